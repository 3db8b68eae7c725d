"""Reference SQL (DuckDB dialect) for the stream jobs: a stream's final
totals equal the batch answer over the whole table."""

from logmetrics.plans.games_sql import GAME_EVENTS_BETWEEN_DATES_SQL
from logmetrics.plans.geo_sql import PROVINCE_VISITS_SQL
from logmetrics.plans.orders_sql import KEYED_PUBLISH_SQL, TOPIC_MESSAGE_DUMP_SQL
from logmetrics.plans.urls_sql import SUBJECT_TEACHER_COUNTS_SQL
from logmetrics.plans.words_sql import WORD_COUNT_SQL

STREAM_RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAM_PROVINCE_VISITS_SQL = PROVINCE_VISITS_SQL
STREAM_SUBJECT_TEACHER_COUNTS_SQL = SUBJECT_TEACHER_COUNTS_SQL
STREAM_GAME_EVENTS_BETWEEN_SQL = GAME_EVENTS_BETWEEN_DATES_SQL

__all__ = ["STREAM_RUNNING_WORD_COUNT_SQL", "STREAM_PROVINCE_VISITS_SQL",
           "STREAM_SUBJECT_TEACHER_COUNTS_SQL", "STREAM_GAME_EVENTS_BETWEEN_SQL",
           "TOPIC_MESSAGE_DUMP_SQL", "KEYED_PUBLISH_SQL"]
