"""DuckDB reference queries used by tests to verify the non-learned columns of model outputs."""

from tunelake.functions.clock import DAY_MS
from tunelake.models.queries import CUTOFF_MS
from tunelake.reports.sql import SKIP_LABELLED_PLAYS
from tunelake.star.sql import KNOWN_USER_PLAYS, UTC

CHURN_OUTCOMES = f"""
SELECT userId AS user_id, max(ts) < {CUTOFF_MS} AS churned FROM ({KNOWN_USER_PLAYS})
WHERE ts >= {CUTOFF_MS - 28 * DAY_MS} AND ts < {CUTOFF_MS + 14 * DAY_MS}
GROUP BY userId HAVING min(ts) < {CUTOFF_MS}
"""

SKIP_OUTCOMES = f"SELECT * FROM ({SKIP_LABELLED_PLAYS}) WHERE ts >= {CUTOFF_MS}"

DAY_PART_SHARES = f"""
SELECT userId AS user_id,
       count(*) FILTER (hour BETWEEN 0 AND 5) / count(*) AS night,
       count(*) FILTER (hour BETWEEN 6 AND 11) / count(*) AS morning,
       count(*) FILTER (hour BETWEEN 12 AND 17) / count(*) AS afternoon,
       count(*) FILTER (hour BETWEEN 18 AND 23) / count(*) AS evening
FROM (SELECT userId, hour({UTC}) AS hour FROM ({KNOWN_USER_PLAYS})) GROUP BY userId
"""
