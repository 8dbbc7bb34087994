WITH landed AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landed_day FROM articles
), last_run AS (
    SELECT max(landed_day) AS run_date FROM landed
)
SELECT (SELECT run_date - 1 FROM last_run) AS run_date, *
FROM (
    WITH articles AS (SELECT * FROM landed WHERE landed_day < (SELECT run_date FROM last_run))
    SELECT * FROM ${sentiment_features}
)
UNION ALL
SELECT (SELECT run_date FROM last_run), * FROM ${sentiment_features}
