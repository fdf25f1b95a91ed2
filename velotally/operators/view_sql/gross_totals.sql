-- Each rider's total before bonuses, without and with the lap charge.
SELECT race_id, bib, rider.category, rider.last_name, rider.first_name,
    results, gross_us, adjusted_us
FROM (
    SELECT race_id, bib, min(struct(stage, category, last_name, first_name)) AS rider,
        count(*) AS results, sum(time_us) AS gross_us, sum(adjusted_us) AS adjusted_us
    FROM {charged_results}
    GROUP BY race_id, bib
    HAVING {enough_stages}
)
