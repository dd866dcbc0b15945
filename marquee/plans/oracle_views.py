"""DuckDB definitions of the derived inputs, as common table expressions.

They state in plain SQL what the catalog, current-rating and tag-row
operators compute, over views named after the raw tables. The DuckDB
statements beside each job are built from them.
"""

# Characters <= U+0020 at either end of a title.
_EDGES = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_WITH_YEAR = r"'(?s)^(.*)\(([0-9]+)\)$'"

MOVIES_CTE = f"""movies AS (
  SELECT movieid,
         CASE WHEN regexp_matches(t, {_WITH_YEAR})
              THEN regexp_replace(regexp_extract(t, {_WITH_YEAR}, 1), {_EDGES}, '', 'g')
              ELSE t END AS title,
         list_sort(list_distinct(list_filter(string_split(coalesce(genres, ''), '|'), lambda g: g <> ''))) AS genres,
         CASE WHEN regexp_matches(t, {_WITH_YEAR})
              THEN TRY_CAST(regexp_extract(t, {_WITH_YEAR}, 2) AS INTEGER) END AS year
  FROM (SELECT movieid, genres, regexp_replace(title, {_EDGES}, '', 'g') AS t FROM movies_raw) AS raw
)"""

VALID_RATING = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

RATINGS_CTE = f"""ratings AS (
  SELECT userid, movieid, rating, "time" FROM (
    SELECT *, row_number() OVER (PARTITION BY userid, movieid
                                 ORDER BY load_batch DESC, "time" DESC NULLS LAST, rating DESC) AS rn
    FROM rating_log WHERE {VALID_RATING}
  ) AS ranked WHERE rn = 1
)"""

TAGS_CTE = """tags AS (
  SELECT DISTINCT userid, movieid, tag, "time" FROM tag_log WHERE tag IS NOT NULL AND "time" IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
