"""Fragments of the DuckDB reference SQL that checks the jobs.

Each job module keeps the reference SQL of its queries as top-level constants built from
these fragments.  They state the same reading rules as :mod:`reviewlens.functions` in DuckDB:
RE2 has no vertical tab in ``\\s`` and DuckDB rounds decimal texts cast to integers, so the
classes and truncations are spelled out.
"""

from __future__ import annotations

# Characters that are not ASCII word characters or ASCII white space.
PUNCT_RE = r"[^A-Za-z0-9_ \t\n\r\f\v]"


def dbl(c: str) -> str:
    """Text as a finite double, else null."""
    return f"(CASE WHEN isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def int32(c: str) -> str:
    """Text as an int, decimals truncated toward zero."""
    return f"TRY_CAST(trunc({dbl(c)}) AS INTEGER)"


def int64(c: str) -> str:
    """Text as a bigint, exact for integer texts, decimals truncated toward zero."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) "
        f"ELSE TRY_CAST(trunc(TRY_CAST(trim({c}) AS DECIMAL(38,10))) AS BIGINT) END)"
    )


def boolean(c: str) -> str:
    return f"(CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END)"


def exact_true(c: str) -> str:
    return f"coalesce({c} = 'True', false)"


def epoch(c: str) -> str:
    return f"make_timestamp({int64(c)} * 1000000)"


def normalized(c: str) -> str:
    return f"regexp_replace(trim(lower({c}), ' '), '{PUNCT_RE}', ' ', 'g')"


def stripped(c: str) -> str:
    return f"trim(regexp_replace({c}, '{PUNCT_RE}', '', 'g'), ' ')"


CLEAN = (
    "clean AS (SELECT * FROM raw_reviews WHERE review IS NOT NULL AND app_id IS NOT NULL "
    "AND author_steamid IS NOT NULL AND language = 'english')"
)

INTERACTIONS = (
    CLEAN
    + ", interactions AS (SELECT app_id, app_name, review_id, language, author_steamid, timestamp_created, "
    + f"{dbl('author_playtime_forever')} AS author_playtime_forever, {exact_true('recommended')} AS recommended "
    + "FROM clean)"
)

SUMMARY = (
    "summary AS (SELECT app_id, avg(sentiment_score) AS avg_sentiment, count(*) AS review_count, "
    "count(*) FILTER (WHERE sentiment_score > 0.6) / count(*) AS positive_ratio "
    "FROM review_sentiment GROUP BY app_id)"
)

LABELS = (
    "labels AS (SELECT app_id, app_name, avg(sentiment_score) AS avg_sentiment_score, count(*) AS total_reviews, "
    "count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS positive_reviews, "
    "count(*) - count(*) FILTER (WHERE sentiment_label = 'POSITIVE') AS negative_reviews, "
    "100.0 * count(*) FILTER (WHERE sentiment_label = 'POSITIVE') / count(*) AS percent_positive, "
    "100.0 * (count(*) - count(*) FILTER (WHERE sentiment_label = 'POSITIVE')) / count(*) AS percent_negative "
    "FROM review_sentiment GROUP BY app_id, app_name)"
)

GAMES = (
    CLEAN
    + ", "
    + SUMMARY
    + ", counts AS (SELECT app_id, count(*) AS total_reviews FROM clean GROUP BY app_id)"
    + ", games AS (SELECT s.app_id, s.avg_sentiment, s.positive_ratio, s.review_count, c.total_reviews "
    + "FROM summary s JOIN counts c ON s.app_id = c.app_id)"
)

FLAT = (
    LABELS
    + ", flat AS (SELECT r.user AS author_index, CAST(e.pos AS INTEGER) AS rank, g.app_id, g.app_name, "
    + "CAST(e.rec.rating AS DOUBLE) AS predicted_rating, l.avg_sentiment_score, l.percent_positive, l.percent_negative "
    + "FROM stored_recs r, LATERAL (SELECT unnest(generate_series(1, len(r.recommendations))) AS pos, "
    + "unnest(r.recommendations) AS rec) e "
    + "JOIN model_games g ON g.app_index = e.rec.item "
    + "LEFT JOIN labels l ON l.app_id = g.app_id AND l.app_name = g.app_name)"
)
