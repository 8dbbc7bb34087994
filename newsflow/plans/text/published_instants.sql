-- The instant and UTC day that each published_at names.
WITH parts AS (
    SELECT article_id,
           regexp_extract(
               published_at,
               '\A(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))\z',
               ['clock', 'sign', 'hours', 'minutes']
           ) AS part
    FROM articles
), offsets AS (
    SELECT article_id,
           try_cast(part.clock AS TIMESTAMP) AS clock,
           coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0)
               * if(part.sign = '-', -1, 1) AS ahead
    FROM parts
), instants AS (
    SELECT article_id, if(abs(ahead) <= 18 * 60, clock - to_minutes(ahead), NULL) AS utc FROM offsets
)
SELECT article_id, make_timestamptz(epoch_us(utc)) AS "timestamp", utc::DATE AS published_day FROM instants
