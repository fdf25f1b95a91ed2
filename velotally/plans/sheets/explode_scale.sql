-- uses: unpivot_marks
SELECT * EXCLUDE (scale, runs, run), CASE WHEN length(run) <= 18 THEN run::BIGINT END AS credit
FROM (
    SELECT *, generate_subscripts(runs, 1)::INT AS place, unnest(runs) AS run
    FROM (SELECT *, regexp_extract_all(scale, '[0-9]+') AS runs FROM unpivot_marks)
)
