WITH sole_heads AS (
    FROM current_sites WHERE is_head_office QUALIFY count(*) OVER (PARTITION BY root) = 1
), cases(rule, breakdown, offends) AS (
    SELECT 'RN-14', status_label, status_key NOT IN (1, 8)
    FROM current_sites WHERE site_type = 2
        AND root IN (SELECT root FROM current_sites WHERE is_head_office AND status = 8)
    UNION ALL
    SELECT 'RN-16', ['0', '1', '2+'][least(@count(is_head_office), 2) + 1], @count(is_head_office) <> 1
    FROM current_sites GROUP BY root
    UNION ALL
    SELECT 'RN-27', head.status_label, branch.start_date > head.status_date AS late
    FROM current_sites branch JOIN sole_heads head USING (root)
    WHERE branch.site_type = 2 AND head.status IN (1, 4, 8) AND late IS NOT NULL
)
SELECT rule, breakdown, count(*) AS evaluated, @count(offends) AS violations FROM cases GROUP BY ALL
