-- The accepted messages, with an article_id, so that they can stand in for `articles`.
SELECT msg_partition || ':' || msg_offset AS article_id, * FROM ${message_decode}
