"""DuckDB SQL that states independently what the parsers produce, used to
check the Spark jobs. Each constant is a ``WITH`` list of views over the raw
tables; the per-report SQL beside each job appends its own ``SELECT``.

DuckDB's JSON functions classify recipe lines exactly as the Spark parser
does: a good line is a JSON object whose ``_id`` and ``ts`` are objects or
null and whose ``ts.date`` is an integer or null.
"""

GOOD_RECIPES_CTE = """
WITH good_lines AS (
  SELECT * FROM {table}
  WHERE NOT regexp_matches(value, '^\\s*$')
    AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$._id'), 'NULL') IN ('OBJECT', 'NULL')
    AND coalesce(json_type(value, '$.ts'), 'NULL') IN ('OBJECT', 'NULL')
    AND coalesce(json_type(value, '$.ts.date'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
),
recipes AS (
  SELECT line_id, value,
    json_extract_string(value, '$._id.oid') AS oid,
    json_extract_string(value, '$.name') AS name,
    json_extract_string(value, '$.ingredients') AS ingredients,
    json_extract_string(value, '$.url') AS url,
    json_extract_string(value, '$.image') AS image,
    CAST(json_extract(value, '$.ts.date') AS BIGINT) AS ts_date,
    json_extract_string(value, '$.cookTime') AS cookTime,
    json_extract_string(value, '$.source') AS source,
    json_extract_string(value, '$.recipeYield') AS recipeYield,
    json_extract_string(value, '$.datePublished') AS datePublished,
    json_extract_string(value, '$.prepTime') AS prepTime,
    json_extract_string(value, '$.description') AS description
  FROM good_lines
)
"""

RECIPES_CTE = GOOD_RECIPES_CTE.replace("{table}", "recipe_json")

# Ingredient line count: '' is 1, only newlines is 0, else the pieces left
# after dropping trailing newlines.
LINE_COUNT_SQL = (
    "CASE WHEN {s} = '' THEN 1 WHEN rtrim({s}, chr(10)) = '' THEN 0 "
    "ELSE len(string_split(rtrim({s}, chr(10)), chr(10))) END"
)

# Length in UTF-16 code units: code points plus one per supplementary character.
UTF16_LENGTH_SQL = "(length({s}) + len(regexp_extract_all({s}, '[\\x{{10000}}-\\x{{10FFFF}}]')))"

# Words of a text line: pieces split on U+0020, empty pieces dropped.
WORDS_CTE = """
WITH words AS (
  SELECT line_id, w FROM (SELECT line_id, unnest(string_split(value, ' ')) AS w FROM text_lines) WHERE w <> ''
)
"""

MATRIX_CTE = """
WITH p AS (SELECT line_id, string_split(value, ',') AS f FROM matrix_lines),
e AS (
  SELECT line_id, f[1] = 'A' AS is_left,
    CASE WHEN f[1] = 'A' THEN f[2] ELSE f[3] END AS idx_s,
    CASE WHEN f[1] = 'A' THEN f[3] ELSE f[2] END AS j,
    f[4] AS v_s, len(f) AS nf
  FROM p
),
entries AS (
  SELECT line_id, CASE WHEN is_left THEN 'A' ELSE 'B' END AS side, j,
    CAST(regexp_replace(idx_s, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS idx,
    CAST(regexp_replace(v_s, '^\\s+|\\s+$', '', 'g') AS FLOAT) AS v
  FROM e
  WHERE nf >= 4
    AND regexp_matches(idx_s, '^\\s*[+-]?\\d+\\s*$')
    AND TRY_CAST(regexp_replace(idx_s, '^\\s+|\\s+$', '', 'g') AS INTEGER) IS NOT NULL
    AND regexp_matches(v_s, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$')
),
a AS (SELECT idx AS i, j, v FROM entries WHERE side = 'A'),
b AS (SELECT j, idx AS k, v FROM entries WHERE side = 'B'),
pp AS (SELECT a.i, b.k, a.v * b.v AS v FROM a JOIN b USING (j)),
c AS (SELECT i, k, sum(CAST(v AS DOUBLE)) AS v, count(*) AS pairs FROM pp GROUP BY i, k)
"""

RATINGS_CTE = """
WITH rp AS (SELECT line_id, value, string_split(value, '::') AS f FROM ratings_dat),
ratings AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS user_id, CAST(f[2] AS INTEGER) AS movie_id,
    CAST(f[3] AS INTEGER) AS rating, make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS ts
  FROM rp
  WHERE len(f) = 4
    AND regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[2], '^[0-9]+$') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[3], '^[0-9]+$') AND TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 5
    AND regexp_matches(f[4], '^[0-9]+$') AND TRY_CAST(f[4] AS BIGINT) <= 4102444800
),
current AS (
  SELECT user_id, movie_id, rating, ts, line_id, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, line_id DESC) AS rn,
      count(*) OVER (PARTITION BY user_id, movie_id) AS lines
    FROM ratings) WHERE rn = 1
),
mp AS (SELECT line_id, string_split(value, '::') AS f FROM movies_dat),
movie_lines AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS movie_id, f[2] AS title,
    list_filter(string_split(f[3], '|'), lambda g: g <> '') AS genres
  FROM mp WHERE len(f) = 3 AND regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
),
movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) AS rn FROM movie_lines) WHERE rn = 1
),
up AS (SELECT line_id, string_split(value, '::') AS f FROM users_dat),
user_lines AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS user_id, upper(f[2]) AS gender, CAST(f[3] AS INTEGER) AS age,
    CAST(f[4] AS INTEGER) AS occupation, nullif(f[5], '') AS zip
  FROM up WHERE len(f) = 5
    AND regexp_matches(f[1], '^[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[3], '^[0-9]+$') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[4], '^[0-9]+$') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
),
users AS (
  SELECT user_id, gender, age, occupation, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) AS rn FROM user_lines) WHERE rn = 1
)
"""

# Good lines of both recipe tables with their source and arrival time.
RECIPE_VERSIONS_CTE = (
    GOOD_RECIPES_CTE.replace("{table}", "recipe_json")
    .replace("WITH good_lines AS", "WITH crawl_good AS")
    .replace("recipes AS (", "crawl AS (")
    .replace("FROM good_lines", "FROM crawl_good")
    + ", "
    + GOOD_RECIPES_CTE.replace("{table}", "recipe_updates")
    .replace("WITH good_lines AS", "update_good AS")
    .replace("recipes AS (", "updates AS (")
    .replace("FROM good_lines", "FROM update_good")
    .replace("SELECT line_id, value,", "SELECT line_id, value, CAST(arrived_at AS TIMESTAMP) AS arrived_at,")
    + """, candidates AS (
  SELECT line_id, value, oid, ts_date, name, ingredients, cookTime, prepTime, datePublished, description,
         false AS from_updates, NULL::TIMESTAMP AS arrived_at FROM crawl WHERE oid IS NOT NULL
  UNION ALL
  SELECT line_id, value, oid, ts_date, name, ingredients, cookTime, prepTime, datePublished, description,
         true, arrived_at FROM updates WHERE oid IS NOT NULL
)
"""
)

# Unicode white space, as Java's Unicode \s class sees it.
WHITESPACE_RUN = "[\\s\\x{00A0}\\x{0085}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{000B}]+"

# Normalised ingredient lines of the good recipes: NFC, lower case, white
# space collapsed and trimmed, empty lines dropped (appended to RECIPES_CTE).
INGREDIENTS_CTE = f"""
, ing AS (
  SELECT line_id, trim(regexp_replace(x, '{WHITESPACE_RUN}', ' ', 'g')) AS ingredient
  FROM (SELECT line_id, unnest(string_split(lower(nfc_normalize(ingredients)), chr(10))) AS x
        FROM recipes WHERE ingredients IS NOT NULL)
), ingr AS (SELECT * FROM ing WHERE ingredient <> '')
"""
