"""DuckDB SQL equivalent of the lot validation report in `transactions`."""

from carefold.feed.validation_sql import REQUESTS

FEED_TRANSACTION_VERDICTS = f"""
SELECT lot_id, count(*) AS n_requests, count(*) FILTER (NOT valid) AS n_invalid,
       min(request_id) FILTER (NOT valid) AS first_invalid_id, n_invalid = 0 AS "committed"
FROM ({REQUESTS})
GROUP BY lot_id
"""
