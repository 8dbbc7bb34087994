WITH sent AS (
    SELECT *, make_timestamp(epoch_us(msg_time))::DATE AS msg_day FROM topic_messages
), earlier AS (
    WITH topic_messages AS (SELECT * FROM sent WHERE msg_day < (SELECT max(msg_day) FROM sent))
    SELECT * FROM ${keyed_features}
)
SELECT published_at, uuid, later.actual_label, earlier.copies AS copies_before, later.copies AS copies_after,
       earlier.positive AS positive_before, earlier.negative AS negative_before,
       later.positive - earlier.positive AS positive_change, later.negative - earlier.negative AS negative_change,
       (abs(positive_change) + abs(negative_change)) / (positive_before + negative_before) AS relative_shift
FROM earlier JOIN ${keyed_features} AS later USING (published_at, uuid)
WHERE earlier.content IS NOT DISTINCT FROM later.content
