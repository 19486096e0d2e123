"""Query-string decoding into a ``MAP<STRING,STRING>`` with built-in functions.

Rules, for a query string ``q`` (callers delete '%' first where the job says so):

* split ``q`` on '&';
* drop trailing '=' from each piece, then split it on '='; keep pieces of
  exactly two parts (so ``a=`` and ``a=&b`` give nothing, ``a=1=2`` and
  ``a==1`` give nothing, ``a=1==`` gives ``a -> 1``, ``=v`` gives ``'' -> v``);
* the key is the first part as is (case-sensitive, not decoded);
* the value has each literal ``\\x`` turned into '%' and is URL-decoded as
  UTF-8 with '+' as a space; incomplete byte sequences become U+FFFD and a
  malformed escape makes the value NULL instead of failing the job;
* ``%+1`` is malformed too, though the decoder would read a signed number;
* when a key repeats, the last kept piece wins.

The kept pieces are found by one pattern, without splitting the query string
piece by piece, and only the values that are asked for are decoded: a job that
needs a few parameters (``param_texts``) never builds the map. Everything runs
inside the JVM; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A kept piece: a key, one '=', a value, and any trailing '='. Possessive quantifiers
# would match the same, but Java runs plain ones twice as fast.
KEPT_PIECE = "(?:^|&)([^=&]*)=([^=&]+)=*(?![^&])"

# Keys and values of the kept pieces, last piece first, of the query-string expression ``{q}``.
KEYS_SQL = f"reverse(regexp_extract_all({{q}}, '{KEPT_PIECE}', 1))"
VALUES_SQL = rf"reverse(regexp_extract_all(if(contains({{q}}, '\\x'), replace({{q}}, '\\x', '%'), {{q}}), '{KEPT_PIECE}', 2))"

# Both as the only element of an array: folding it binds them to a name, so that they are found once.
PIECES_SQL = f"array(struct({KEYS_SQL} AS keys, {VALUES_SQL} AS vals))"

# SQL expression of the whole map.
QUERY_PARAMS_SQL = f"""aggregate(
  {PIECES_SQL},
  cast(map() AS MAP<STRING, STRING>),
  (acc, found) -> map_from_arrays(
    reverse(array_distinct(found.keys)),
    transform(
      transform(reverse(array_distinct(found.keys)), k -> get(found.vals, array_position(found.keys, k) - 1)),
      v -> if(instr(v, '%+') > 0, null, try_url_decode(v)))))"""

DEFAULT_FUNCTION_NAME = "split_query_params"


def query_params(column_name: str) -> Column:
    """Decoded parameter map of the named string column."""
    return F.expr(QUERY_PARAMS_SQL.format(q=f"`{column_name}`"))


def found_params(q: str) -> dict[str, Column]:
    """Columns with the keys and the values of the kept pieces of the SQL expression ``q``, for ``param_texts``."""
    return {"_keys": F.expr(KEYS_SQL.format(q=q)), "_vals": F.expr(VALUES_SQL.format(q=q))}


def param_texts(keys: list[str], absent: str) -> Column:
    """Array of the value of each key, not decoded yet, ``absent`` where there is no such parameter.

    Reads the columns of ``found_params``. The look-ups are plain expressions, which Spark
    compiles; inside a lambda function they would be interpreted and take most of a job's time."""
    return F.array(*[F.coalesce(F.get("_vals", F.array_position("_keys", F.lit(key)) - 1), F.lit(absent)) for key in keys])


def decoded(text: Column) -> Column:
    """URL-decoded value; NULL when an escape is malformed."""
    return F.when(~text.contains("%+"), F.try_url_decode(text))


def with_query_params(df: DataFrame, source: str, target: str = "params") -> DataFrame:
    return df.withColumn(target, query_params(source))


def register_query_params_function(spark: SparkSession, name: str = DEFAULT_FUNCTION_NAME) -> str:
    """Register the decoder as a SQL function ``name(q STRING)``.

    It is a SQL function with a SQL body, so the analyzer inlines it into each
    calling plan: no Python worker, full column pruning. A NULL argument gives
    NULL.
    """
    body = QUERY_PARAMS_SQL.format(q="q")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(q STRING) "
        f"RETURNS MAP<STRING, STRING> RETURN {body}"
    )
    return name
