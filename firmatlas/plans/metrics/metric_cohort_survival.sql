SELECT cohort, label AS size_label,
       sum(eligible_1y)::BIGINT AS eligible_1y, sum(survivors_1y)::BIGINT AS survivors_1y,
       @ratio(sum(survivors_1y), sum(eligible_1y)) AS rate_1y,
       sum(eligible_3y)::BIGINT AS eligible_3y, sum(survivors_3y)::BIGINT AS survivors_3y,
       @ratio(sum(survivors_3y), sum(eligible_3y)) AS rate_3y,
       sum(eligible_5y)::BIGINT AS eligible_5y, sum(survivors_5y)::BIGINT AS survivors_5y,
       @ratio(sum(survivors_5y), sum(eligible_5y)) AS rate_5y
FROM mart_survival JOIN dim_code_lists ON dimension = 'size' AND member_key = size_key
GROUP BY cohort, label
