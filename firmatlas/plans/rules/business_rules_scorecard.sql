WITH results AS (
    FROM rules_activity_codes UNION ALL FROM rules_micro_entrepreneur UNION ALL FROM rules_regime_dates
    UNION ALL FROM rules_site_status UNION ALL FROM rules_future_dates UNION ALL FROM rules_head_office
    UNION ALL FROM rules_identity UNION ALL FROM rules_table_grain UNION ALL FROM rules_cross_source
)
SELECT rule, coalesce(sum(evaluated), 0)::BIGINT AS evaluated, coalesce(sum(violations), 0)::BIGINT AS violations,
       @ratio(sum(violations), sum(evaluated)) AS rate,
       first(breakdown ORDER BY violations DESC, breakdown) FILTER (WHERE violations > 0) AS worst_breakdown
FROM (SELECT printf('RN-%02d', unnest(range(1, 31))) AS rule) LEFT JOIN results USING (rule)
GROUP BY rule
