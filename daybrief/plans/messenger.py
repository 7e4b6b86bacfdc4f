"""Query plans for messenger reply times and message graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from daybrief.metrics import messenger
from daybrief.plans import inputs

_WITH_EDGES = """
WITH RECURSIVE
edges AS MATERIALIZED (
    SELECT user_id AS src, receiver_id AS dst, count(*) AS weight
    FROM message_actions WHERE user_id <> receiver_id GROUP BY ALL)"""


def messenger_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour reply rate and median reply time for each day."""
    return messenger.messenger_reply_times(inputs.messages(spark, data_dir))


MESSENGER_REPLY_TIMES_SQL = """
WITH notes AS (
    SELECT DISTINCT user_id, receiver_id, time FROM message_actions
    WHERE user_id <> receiver_id AND time IS NOT NULL),
waits AS (
    SELECT note.time::DATE AS event_date, (epoch_us(reply.time) - epoch_us(note.time)) / 1e6 AS wait
    FROM notes AS note ASOF LEFT JOIN notes AS reply
        ON reply.user_id = note.receiver_id AND reply.receiver_id = note.user_id AND note.time < reply.time)
SELECT event_date, count(*) AS sent, count(*) FILTER (wait <= 86400) AS answered, answered / sent AS reply_rate,
    list_sort(list(wait) FILTER (wait <= 86400))[(answered + 1) // 2] AS median_wait_seconds
FROM waits GROUP BY event_date"""


def messenger_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and size of each user's connected component in the message graph."""
    return messenger.messenger_components(inputs.messages(spark, data_dir))


MESSENGER_COMPONENTS_SQL = f"""{_WITH_EDGES},
labels(user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([user_id, receiver_id]) AS id FROM message_actions)
    WHERE id IS NOT NULL
    UNION ALL
    SELECT dst, min(changed.label)
    FROM labels AS changed
    JOIN (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges) ON src = changed.user_id
    JOIN recurring.labels AS known ON known.user_id = dst AND changed.label < known.label
    GROUP BY dst)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels"""


def messenger_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's weighted PageRank in the directed message graph."""
    return messenger.messenger_influence(inputs.messages(spark, data_dir))


MESSENGER_INFLUENCE_SQL = f"""{_WITH_EDGES},
shares AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM edges),
users AS (SELECT DISTINCT unnest([src, dst]) AS user_id FROM edges),
scores(step, user_id, score) AS (
    SELECT 0, user_id, 1 / count(*) OVER () FROM users
    UNION ALL
    SELECT step + 1, user_id, 0.85 * coalesce(received, 0)
        + (0.15 + 0.85 * sum(if(user_id IN (SELECT src FROM edges), 0, score)) OVER ()) / count(*) OVER ()
    FROM scores LEFT JOIN (
        SELECT dst, sum(score * share) AS received FROM scores JOIN shares ON src = user_id GROUP BY dst
    ) ON dst = user_id
    WHERE step < 20)
SELECT user_id, score FROM scores WHERE step = 20"""


def messenger_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's community ID and size, using label propagation over mutual contacts."""
    return messenger.messenger_communities(inputs.messages(spark, data_dir))


MESSENGER_COMMUNITIES_SQL = f"""{_WITH_EDGES},
contacts AS (
    SELECT there.src, there.dst, there.weight + back.weight AS weight
    FROM edges AS there JOIN edges AS back ON back.src = there.dst AND back.dst = there.src),
voters AS (FROM (SELECT * FROM contacts UNION ALL SELECT src, src, max(weight) FROM contacts GROUP BY src)),
labels(step, user_id, label) AS (
    SELECT DISTINCT 0, src, src FROM contacts
    UNION ALL
    SELECT step + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (SELECT step, dst, label, sum(weight) AS votes FROM labels JOIN voters ON src = user_id GROUP BY ALL)
    WHERE step < 10 GROUP BY step, dst)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels WHERE step = 10"""
