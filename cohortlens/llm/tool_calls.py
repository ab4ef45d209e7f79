"""Tool calls in chats: results linked, calls in order, arguments checked and in canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

KINDS = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "number": "(BIGINT|DOUBLE|DECIMAL.*)",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}

# Texts (their quotes and escapes stay together), runs that may be numbers, and all else.
JSON_PARTS = r'(?s)"(?:[^"\\]|\\.)*+"?|[-+.0-9eE]+|[^-+.0-9eE"]+'
NUMBER = r"^-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]{1,8}))?$"
MOST_DIGITS = 38  # of a decimal


def _plain_number(number: Column) -> Column:
    """A JSON number without exponent and needless zeros; one too long for a decimal gets a fixed form with exponent."""
    whole, fraction, power = (F.regexp_extract(number, NUMBER, i) for i in (1, 2, 3))
    written = F.concat(whole, fraction)
    started = F.regexp_replace(written, "^0+", "")
    digits = F.regexp_replace(started, "0+$", "")
    point = F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0)) - F.length(written) + F.length(started)
    size = F.length(digits)
    fits = (F.greatest(point, size) <= MOST_DIGITS) & (F.greatest(size, size - point) <= MOST_DIGITS)
    plain = F.when(~fits, F.concat(F.lit("0."), digits, F.lit("E"), point.cast("string"))) \
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)) \
        .when(size <= point, F.rpad(digits, point, "0")) \
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size)))
    return F.when(size == 0, "0").otherwise(F.concat(F.when(number.startswith("-"), "-").otherwise(""), plain))


def _same_numbers(json: Column) -> Column:
    """JSON text in which equal numbers are written alike; texts inside it stay as they are."""
    parts = F.transform(F.regexp_extract_all(json, F.lit(JSON_PARTS), F.lit(0)),
                        lambda part: F.when(part.rlike(NUMBER), _plain_number(part)).otherwise(part))
    return F.when(json.rlike("[0-9][.eE]|-0"), F.array_join(parts, "")).otherwise(json)


def _steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of each call whose needs can all be met.

    Calls that need one other form chains. Each points at the call it needs, then at what
    that one points at, and so on, which doubles the distance every time. Only calls that
    need several are then placed one after another along a path.
    """
    key = ["conv_id", "call_id"]
    needs = F.array_distinct(F.array_compact(F.coalesce("needs", F.array().cast("array<string>"))))
    calls = calls.select(*key, needs.alias("needs"))
    chained = calls.where(F.size("needs") == 1).select(*key, F.col("needs")[0].alias("origin"), F.lit(1).alias("distance"),
                                                       F.lit(False).alias("done"))
    waiting, before = None, None
    while waiting is None or 0 < waiting != before:
        ahead = chained.select("conv_id", F.col("call_id").alias("origin"), F.col("origin").alias("next"),
                               F.col("distance").alias("more"), F.col("done").alias("next_done"))
        chained = chained.where("NOT done").join(ahead, ["conv_id", "origin"], "left").select(
            *key, F.coalesce("next", "origin").alias("origin"),
            (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"),
            F.coalesce("next_done", F.lit(True)).alias("done")).unionByName(chained.where("done")).checkpoint()
        waiting, before = chained.where("NOT done").count(), waiting
    chained = chained.where("done").drop("done")  # what is left needs itself

    placed = calls.where(F.size("needs") == 0).select(*key, F.lit(0).alias("step"))
    several = calls.where(F.size("needs") > 1).select(*key, F.size("needs").alias("n"), F.explode("needs").alias("need"))
    several = several.join(chained.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left").select(
        *key, "n", F.coalesce("origin", "need").alias("origin"), F.coalesce("distance", F.lit(0)).alias("distance")).checkpoint()
    while not several.isEmpty():
        new = several.join(placed.withColumnRenamed("call_id", "origin"), ["conv_id", "origin"]).groupBy(*key).agg(
            F.count("*").alias("found"), F.first("n").alias("n"), (F.max(F.col("step") + F.col("distance")) + 1).alias("step")) \
            .where("found = n").select(*key, "step").checkpoint()
        if new.isEmpty():
            break
        placed = placed.unionByName(new)
        several = several.join(new, key, "left_anti").checkpoint()
    return placed.unionByName(chained.join(placed.withColumnRenamed("call_id", "origin"), ["conv_id", "origin"]).select(
        *key, (F.col("step") + F.col("distance")).alias("step")))


def _problems(arguments: Column, fields: dict[str, tuple[str, bool]]) -> Column:
    """What is wrong with parsed arguments, for one tool's fields: name -> (type, required)."""
    checks = []
    for name, (kind, required) in sorted(fields.items()):
        value = F.try_variant_get(arguments, f"$['{name}']", "variant")
        missing = value.isNull() | F.is_variant_null(value)
        checks += [F.when(missing & F.lit(required), f"{name}: missing"),
                   F.when(~missing & ~F.schema_of_variant(value).rlike(f"^{KINDS[kind]}$"), f"{name}: not {kind}")]
    names = F.map_keys(arguments.try_cast("map<string,variant>"))
    extra = F.transform(F.array_except(names, F.array(*map(F.lit, fields)).cast("array<string>")),
                        lambda name: F.concat(name, F.lit(": unknown")))
    return F.when(names.isNull(), F.array(F.lit("not an object"))).otherwise(
        F.concat(F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"), F.array_sort(extra)))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call: its step, canonical arguments, what is wrong with them, and its result.

    ``messages`` has conv_id, turn, kind ("call" or "result"), call_id, tool, arguments
    (JSON), needs (ids of calls whose results it uses) and content. ``tools`` gives each
    tool's fields as name -> (type, required).

    Calls and results are hash-joined by conversation and identifier. ``step`` is 0 for
    calls that need nothing, else one more than the last step they need, so sorting by
    (step, turn, call_id) puts every call behind those it needs. It is null if a needed
    call is missing or calls need each other. ``arguments`` are written without white
    space and with sorted keys at all depths. Equal numbers are written alike, so that 1.0
    and 1e0 are the integer 1; those over 38 digits are rounded to doubles. ``problems``
    is empty for valid arguments.

    Of several calls or results with one identifier, that of the smallest turn counts
    (then the smallest content). Rows without conversation or identifier are left out.
    A call without a result has a null ``result``; a result without a call is dropped.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    key = ["conv_id", "call_id"]
    messages = messages.dropna(subset=key)
    calls = messages.where("kind = 'call'").groupBy(*key).agg(
        F.min(F.struct("turn", "tool", "arguments", "needs")).alias("call")).select(*key, "call.*")
    results = messages.where("kind = 'result'").groupBy(*key).agg(
        F.min(F.struct("turn", "content")).alias("first")).select(*key, F.col("first.content").alias("result"))
    linked = calls.join(results.hint("shuffle_hash"), key, "left").checkpoint()

    parsed = F.try_parse_json(_same_numbers(F.col("arguments")))
    problems = F.array(F.lit("unknown tool"))
    for tool, fields in tools.items():
        problems = F.when(F.col("tool") == tool, _problems(F.col("parsed"), fields)).otherwise(problems)
    problems = F.when(F.col("parsed").isNull(), F.array(F.lit("not JSON"))).otherwise(problems)
    return linked.withColumn("parsed", parsed).join(_steps(linked), key, "left").select(
        *key, "turn", "step", "tool", F.to_json("parsed").alias("arguments"), problems.alias("problems"), "result")
