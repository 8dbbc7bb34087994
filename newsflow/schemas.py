"""Schema definitions and column groups shared across jobs."""

TEXT_FIELDS = ("title", "description", "snippet")
CONTENT_FIELDS = (*TEXT_FIELDS, "language", "source", "categories")
ARTICLE_FIELDS = ("uuid", "published_at", *CONTENT_FIELDS)

# An article's storage key, compared by exact string match. The last write wins.
ARTICLE_KEY = ("published_at", "uuid")

# Messages have no key, so versions of an article can be in different partitions. Order by timestamp first.
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)

ARTICLE = (
    "uuid string, published_at string, title string, description string, snippet string, "
    "language string, source string, categories array<string>"
)
STORED_ARTICLE = f"article_id bigint, {ARTICLE}, landed_at timestamp"
FEED_PAGE = "poll_id bigint, polled_at timestamp, body string"
MESSAGE = (
    "msg_partition int, msg_offset bigint, msg_time timestamp, topic string, msg_key binary, "
    "msg_value binary, msg_headers array<struct<key: string, value: binary>>"
)
REJECTED_MESSAGE = "msg_partition int, msg_offset bigint, msg_time timestamp, reason string, msg_value binary"
MESSAGE_REPAIR = "repair_id bigint, msg_partition int, msg_offset bigint, repaired_at timestamp, repaired_value binary"
BUCKET_OBJECT = "object_name string, updated_at timestamp, content string"

WORD_COUNTS = "word string, negative bigint, positive bigint"
FEATURES = (
    "title string, description string, snippet string, language string, timestamp timestamp, "
    "source string, categories string, words array<string>, feature array<bigint>, actual_label int"
)
DATED_FEATURES = f"run_date date, {FEATURES}"

LEXICON = "word string, polarity decimal(4,3)"
MODIFIERS = "word string, kind string, factor decimal(4,3)"
STOP_WORDS = "word string"
LEMMAS = "form string, lemma string"
NOUNS = "noun string, irregular_form string"
