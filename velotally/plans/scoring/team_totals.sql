-- uses: top_n_overall
SELECT race_id, category, team, count(*) AS counted, sum(time_us)::BIGINT AS time_us,
       count(*) = max(quota) AS is_full
FROM top_n_overall
GROUP BY ALL
