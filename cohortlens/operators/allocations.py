"""Allocation snapshots: trees of lines (name, values, subLines) stored as JSON text.

Each payload is parsed once into a VARIANT; everything after that navigates the
binary value.  Work on one record's tree (depth-1 lines, class sums, a parent's
children) uses higher-order array functions inside the row, so it needs no
shuffle.  So does flattening a tree of any depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit
from ..session import materialise

_SNAPSHOT_FILE = r"allocation_([0-9]{8})_"


def snapshot_date(file_name: Column) -> Column:
    """The yyyyMMdd date in ``allocation_<yyyyMMdd>_<n>[...].json.gz``."""
    return F.try_to_date(F.regexp_extract(file_name, _SNAPSHOT_FILE, 1), "yyyyMMdd")


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _children(node: Column) -> Column:
    return _get(node, "$.subLines", "array<variant>")


def _first_value(node: Column) -> Column:
    return _get(node, "$.values[0].rawValue", "double")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse every record: adds snapshot_dt, the parsed ``doc`` and ``reason`` (NULL when valid).

    A record is valid when its payload is a JSON object whose resultLine is an object.
    """
    doc = F.try_parse_json(F.col("payload"))
    parsed = records.select("*", snapshot_date(F.col("file_name")).alias("snapshot_dt"), doc.alias("doc"))
    root_obj = _get(F.col("doc"), "$.resultLine", "map<string,variant>")
    reason = (F.when(F.col("payload").isNull(), F.lit("null payload"))
               .when(F.col("doc").isNull(), F.lit("invalid JSON"))
               .when(root_obj.isNull(), F.lit("resultLine is not an object")))
    return parsed.select("*", reason.alias("reason"))


def snapshot_quarantine(parsed: DataFrame) -> DataFrame:
    """Records that cannot be used, with file name and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "portfolio_id", "snapshot_dt", "reason")


def valid_records(parsed: DataFrame) -> DataFrame:
    """Valid records with their tree ``root`` (resultLine), every record row kept."""
    return parsed.where(F.col("reason").isNull()).select(
        "snapshot_dt", "portfolio_id", "file_name", _get(F.col("doc"), "$.resultLine", "variant").alias("root"))


def latest_records(valid: DataFrame) -> DataFrame:
    """One record per (snapshot_dt, portfolio_id): the one from the file name sorting last."""
    return valid.groupBy("snapshot_dt", "portfolio_id").agg(
        F.max("file_name").alias("file_name"), F.max_by("root", "file_name").alias("root"))


def snapshots(records: DataFrame, snapshot_dt=None) -> DataFrame:
    """Valid, de-duplicated records: (snapshot_dt, portfolio_id, file_name, root)."""
    parsed = parse_records(records)
    if snapshot_dt is not None:
        parsed = parsed.where(F.col("snapshot_dt") == date_lit(snapshot_dt))
    return latest_records(valid_records(parsed))


def snapshot_summary(snaps: DataFrame) -> DataFrame:
    """The snapshot table: root name, root value and number of top-level lines per record."""
    root = F.col("root")
    return snaps.select("snapshot_dt", "portfolio_id", "file_name", _get(root, "$.name", "string").alias("root_name"),
                        _first_value(root).alias("root_value"),
                        F.coalesce(F.array_size(_children(root)), F.lit(0)).alias("lines"))


def allocation_breakdown(snaps: DataFrame) -> DataFrame:
    """Name and first value of each top-level line, in array order."""
    lines = snaps.select("snapshot_dt", "portfolio_id",
                         F.posexplode(_children(F.col("root"))).alias("position", "line"))
    return lines.select("snapshot_dt", "portfolio_id", F.col("position").cast("int").alias("position"),
                        _get(F.col("line"), "$.name", "string").alias("line_name"),
                        _first_value(F.col("line")).alias("value"))


def allocation_line_at(snaps: DataFrame, position: int = 3) -> DataFrame:
    """Child count of the root, and name and value of the top-level line at ``position`` (0-based)."""
    kids = _children(F.col("root"))
    line = F.get(kids, position)
    return snaps.select("snapshot_dt", "portfolio_id", F.coalesce(F.array_size(kids), F.lit(0)).alias("child_count"),
                        _get(line, "$.name", "string").alias("line_name"), _first_value(line).alias("value"))


def _line_fields(line: Column, kids: Column) -> list[Column]:
    def add(sums: Column, kid: Column) -> Column:
        value = _first_value(kid)
        return F.struct(F.coalesce(sums["child_sum"] + value, value, sums["child_sum"]).alias("child_sum"),
                        (sums["missing_children"] + value.isNull().cast("int")).alias("missing_children"))

    none = F.struct(F.lit(None).cast("double").alias("child_sum"), F.lit(0).alias("missing_children"))
    return [_get(line, "$.name", "string").alias("name"), _first_value(line).alias("value"),
            _get(line, "$.values[1].rawValue", "double").alias("weight"), F.size(kids).alias("children"),
            F.aggregate(kids, none, add).alias("sums")]


def tree_lines(root: Column, fields: Callable[[Column, Column], list[Column]]) -> Column:
    """All lines of a tree at any depth, as structs of pos_path, depth, name_path and ``fields(line, its subLines)``.

    The tree is walked inside its row, level by level, so it takes one pass over the
    records and no shuffle. Only the lines of the level being visited are kept whole.
    There are no more levels than lines with ``subLines``, which bounds the walk.
    """
    def opened(level: Column) -> Column:
        return F.transform(level, lambda x: F.struct(
            x["pos_path"].alias("pos_path"), x["depth"].alias("depth"), x["name_path"].alias("name_path"),
            x["line"].alias("line"), F.coalesce(_children(x["line"]), F.array()).alias("kids")))

    def below(parent: Column) -> Column:
        return F.transform(parent["kids"], lambda line, i: F.struct(
            F.concat(parent["pos_path"], F.lit("."), i.cast("string")).alias("pos_path"),
            (parent["depth"] + 1).alias("depth"),
            F.concat_ws(" / ", parent["name_path"], _get(line, "$.name", "string")).alias("name_path"),
            line.alias("line")))

    def visited(level: Column) -> Column:
        return F.transform(level, lambda x: F.struct(
            x["pos_path"].alias("pos_path"), x["depth"].alias("depth"), x["name_path"].alias("name_path"),
            *fields(x["line"], x["kids"])))

    top = opened(F.array(F.struct(F.lit("0").alias("pos_path"), F.lit(0).alias("depth"),
                                  _get(root, "$.name", "string").alias("name_path"), root.alias("line"))))
    levels = F.regexp_count(F.to_json(root), F.lit('"subLines"')) + 1
    return F.aggregate(
        F.sequence(F.lit(1), levels), F.struct(top.alias("level"), F.slice(visited(top), 1, 0).alias("done")),
        lambda walk, _: F.struct(opened(F.flatten(F.transform(walk["level"], below))).alias("level"),
                                 F.concat(walk["done"], visited(walk["level"])).alias("done")),
        lambda walk: walk["done"])


def tree_nodes(snaps: DataFrame) -> DataFrame:
    """One row per line of every tree, at any depth.

    Columns: snapshot_dt, portfolio_id, pos_path, depth, name_path, name, value, weight,
    children, child_sum, missing_children.
    """
    lines = snaps.select("snapshot_dt", "portfolio_id", F.explode(tree_lines(F.col("root"), _line_fields)).alias("line"))
    return lines.select("snapshot_dt", "portfolio_id", "line.*").select("*", "sums.*").drop("sums")


def flatten_allocation_tree(snaps: DataFrame) -> DataFrame:
    """One row per node: pos_path, depth, name_path, name, first value, weight and child count."""
    return tree_nodes(snaps).select("snapshot_dt", "portfolio_id", "pos_path", "depth", "name_path",
                                               "name", "value", "weight", "children")


def fund_exposure(snaps: DataFrame) -> DataFrame:
    """Total held, holders and the largest holder's share per snapshot date and fund.

    Funds are the lines without lines of their own, at any depth, by name. A
    portfolio's lines of one name are summed first.
    """
    funds = tree_nodes(snaps).where((F.col("depth") > 0) & (F.col("children") == 0))
    held = funds.groupBy("snapshot_dt", F.col("name").alias("fund"), "portfolio_id").agg(
        F.sum(F.coalesce("value", F.lit(0.0))).alias("value"))
    total = F.sum("value")
    return held.groupBy("snapshot_dt", "fund").agg(
        total.alias("total_value"), F.count(F.when(F.col("value") > 0, 1)).alias("holders"),
        F.when(total != 0, F.max("value") / total).alias("largest_share"))


def snapshot_file_summary(records: DataFrame, snapshot_dt=None) -> DataFrame:
    """Date, record count and unreadable records of each snapshot file, optionally of one date."""
    if snapshot_dt is not None:
        records = records.where(snapshot_date(F.col("file_name")) == date_lit(snapshot_dt))
    return parse_records(records).groupBy("file_name", "snapshot_dt").agg(
        F.count("*").alias("records"), F.count("reason").alias("invalid"))


def model_followers(portfolio: DataFrame, id_label: DataFrame) -> DataFrame:
    """(portfolio_id, model_id) for each portfolio that has a model.

    The label ``Model <strategy> <risk level>`` of a portfolio id makes that portfolio
    the model for all others of the strategy and risk level.
    """
    models = id_label.where(F.col("id_kind") == "portfolio_id").select("label", F.col("id_value").alias("model_id"))
    label = F.concat(F.lit("Model "), F.col("strategy"), F.lit(" "), F.col("risk_level").cast("string"))
    return portfolio.select("portfolio_id", label.alias("label")).distinct().join(models, "label") \
        .where(F.col("portfolio_id") != F.col("model_id")).drop("label")


def rebalancing_trades(snaps: DataFrame, portfolio: DataFrame, id_label: DataFrame) -> DataFrame:
    """Amount to buy (positive) or sell per class to give each portfolio its model's weights.

    Weights are taken from the payloads once, for both sides.
    """
    weights = materialise(class_weights(snaps))
    followers = model_followers(portfolio, id_label)
    targets = weights.select("snapshot_dt", F.col("portfolio_id").alias("model_id"), F.col("classes").alias("target"))
    rows = weights.join(followers, "portfolio_id").join(targets, ["snapshot_dt", "model_id"]).select(
        "snapshot_dt", "portfolio_id", "root_value",
        F.explode(_side_by_side("target", "target_weight", "classes", "weight")).alias("c"))
    weight, target = (F.coalesce(c, F.lit(0.0)) for c in ("c.weight", "c.target_weight"))
    return rows.select("snapshot_dt", "portfolio_id", "c.asset_class", weight.alias("weight"),
                       target.alias("target_weight"), ((target - weight) * F.col("root_value")).alias("trade"))


def allocation_tree_consistency(snaps: DataFrame) -> DataFrame:
    """For every node with children: does its value equal the sum of its children's values (to 0.01 each)?"""
    nodes = tree_nodes(snaps).where(F.col("children") > 0)
    ok = (F.col("value").isNotNull() & (F.col("missing_children") == 0)
          & (F.abs(F.col("value") - F.col("child_sum")) <= F.lit(0.01) * F.col("children")))
    return nodes.select("snapshot_dt", "portfolio_id", "pos_path", "value", "child_sum",
                        F.col("missing_children").cast("int").alias("missing_children"),
                        F.coalesce(ok, F.lit(False)).alias("ok"))


def payload_key_inventory(parsed: DataFrame) -> DataFrame:
    """Keys seen at the payload top, the root line and the lines below it, with the number of records.

    Every valid record row counts (no de-duplication); a record counts once per
    scope and key however many of its lines carry the key.  Each record gathers its own
    distinct keys, so the payloads are read once and only counts of keys are shuffled.
    """
    def keys_of(v: Column) -> Column:
        return F.coalesce(F.map_keys(_get(v, "$", "map<string,variant>")), F.array().cast("array<string>"))

    def scoped(scope: str, keys: Column) -> Column:
        return F.transform(F.array_distinct(keys), lambda k: F.struct(F.lit(scope).alias("scope"), k.alias("key_name")))

    root = _get(F.col("doc"), "$.resultLine", "variant")
    valid = parsed.where(F.col("reason").isNull()).select("doc", root.alias("root"))
    lines = F.filter(tree_lines(F.col("root"), lambda line, _: [keys_of(line).alias("keys")]), lambda x: x["depth"] > 0)
    keys = F.concat(scoped("payload", keys_of(F.col("doc"))), scoped("root", keys_of(F.col("root"))),
                    scoped("line", F.flatten(F.transform(lines, lambda x: x["keys"]))))
    return valid.select(F.explode(keys).alias("k")).groupBy("k.scope", "k.key_name").agg(F.count(F.lit(1)).alias("records"))


def _class_lines(root: Column) -> Column:
    """Top-level lines as an array of struct(name, value)."""
    return F.transform(F.coalesce(_children(root), F.array()),
                       lambda c: F.struct(_get(c, "$.name", "string").alias("name"), _first_value(c).alias("value")))


def money_market_share(snaps: DataFrame, line_name: str = "Money Market") -> DataFrame:
    """Value of top-level lines named ``line_name`` per record and its share of the root value."""
    lines = F.filter(_class_lines(F.col("root")), lambda x: (x["name"] == line_name) & x["value"].isNotNull())
    mm = F.aggregate(lines, F.lit(0.0), lambda a, x: a + x["value"])
    root_value = _first_value(F.col("root"))
    return snaps.select("snapshot_dt", "portfolio_id", mm.alias("money_market_value"),
                        F.when(root_value != 0, mm / root_value).alias("share"))


def class_weights(snaps: DataFrame) -> DataFrame:
    """Records with a positive root value and their class weights as an array of struct(asset_class, weight).

    The weight of a class is the summed first value of the top-level lines with
    that name over the root value, computed inside the row.
    """
    root_value = _first_value(F.col("root"))
    rows = snaps.select("snapshot_dt", "portfolio_id", root_value.alias("root_value"),
                        _class_lines(F.col("root")).alias("_lines")).where(F.col("root_value") > 0)
    names = F.array_distinct(F.transform(F.col("_lines"), lambda x: x["name"]))

    def weight(name):
        vals = F.transform(F.filter(F.col("_lines"), lambda x: x["name"].eqNullSafe(name) & x["value"].isNotNull()),
                           lambda x: x["value"])
        total = F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x))
        return F.struct(name.alias("asset_class"), (total / F.col("root_value")).alias("weight"))
    return rows.select("snapshot_dt", "portfolio_id", "root_value", F.transform(names, weight).alias("classes"))


def asset_class_weights(snaps: DataFrame) -> DataFrame:
    """Aggregate asset-class mix per snapshot date over records with a positive root value."""
    root_value = _first_value(F.col("root"))
    pos = snaps.where(root_value > 0)
    lines = allocation_breakdown(pos)
    per_class = lines.groupBy("snapshot_dt", F.col("line_name").alias("asset_class")).agg(
        F.sum("value").alias("total_value"),
        F.count_distinct(F.when(F.col("value") > 0, F.col("portfolio_id"))).alias("holders"))
    totals = pos.groupBy("snapshot_dt").agg(F.sum(root_value).alias("_total"))
    out = per_class.join(totals, "snapshot_dt")
    weight = F.col("total_value") / F.col("_total")
    return out.select("snapshot_dt", "asset_class", "total_value", weight.alias("weight"), "holders")


def _side_by_side(first: str, first_weight: str, second: str, second_weight: str) -> Column:
    """Two arrays of class weights as one array with both weights of every class in either, 0 where absent."""
    names = F.array_distinct(F.concat(*(F.transform(c, lambda x: x["asset_class"]) for c in (second, first))))

    def lookup(classes, name):
        hit = F.filter(classes, lambda x: x["asset_class"].eqNullSafe(name))
        return F.when(F.size(hit) > 0, hit[0]["weight"]).otherwise(F.lit(0.0))
    return F.transform(names, lambda n: F.struct(n.alias("asset_class"), lookup(F.col(first), n).alias(first_weight),
                                                 lookup(F.col(second), n).alias(second_weight)))


def allocation_drift(snaps: DataFrame) -> DataFrame:
    """Change in each class weight between a portfolio's consecutive snapshot dates.

    The previous snapshot's weights come from a ``lag`` over the portfolio's few
    snapshot dates; the two weight arrays are then merged inside the row.
    """
    cw = class_weights(snaps)
    w = Window.partitionBy("portfolio_id").orderBy("snapshot_dt")
    paired = cw.select("portfolio_id", "snapshot_dt", "classes", F.lag("snapshot_dt").over(w).alias("prev_dt"),
                       F.lag("classes").over(w).alias("_prev")).where(F.col("prev_dt").isNotNull())
    rows = paired.select("portfolio_id", "prev_dt", "snapshot_dt",
                         F.explode(_side_by_side("_prev", "prev_weight", "classes", "weight")).alias("c"))
    return rows.select("portfolio_id", "prev_dt", "snapshot_dt", "c.asset_class", "c.prev_weight", "c.weight",
                       (F.col("c.weight") - F.col("c.prev_weight")).alias("drift"))


def cohort_allocation_profile(snaps: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Mean class weight per (snapshot date, strategy, risk level); absent classes count as 0."""
    pf = (portfolio.where(F.col("strategy").isNotNull() & F.col("risk_level").isNotNull())
                   .select("portfolio_id", "strategy", "risk_level"))
    cw = class_weights(snaps).join(pf, "portfolio_id")
    keys = ["snapshot_dt", "strategy", "risk_level"]
    sizes = cw.groupBy(*keys).agg(F.count(F.lit(1)).alias("portfolios"))
    exploded = cw.select(*keys, F.explode("classes").alias("c"))
    per_class = exploded.groupBy(*keys, F.col("c.asset_class").alias("asset_class")).agg(
        F.sum(F.coalesce(F.col("c.weight"), F.lit(0.0))).alias("_sum"))
    out = per_class.join(sizes, keys)
    return out.select(*keys, "asset_class", (F.col("_sum") / F.col("portfolios")).alias("avg_weight"), "portfolios")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the record table.
# ---------------------------------------------------------------------------

SNAPSHOTS_CTE = r"""
rec AS (
  SELECT file_name, portfolio_id, payload,
         strptime(regexp_extract(file_name, 'allocation_([0-9]{8})_', 1), '%Y%m%d')::DATE AS snapshot_dt
  FROM allocation_snapshot
),
valid AS (
  SELECT * FROM rec
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.resultLine') = 'OBJECT'
),
snaps AS (
  SELECT snapshot_dt, portfolio_id, arg_max(file_name, file_name) AS file_name,
         arg_max(json_extract(payload, '$.resultLine'), file_name) AS root
  FROM valid GROUP BY snapshot_dt, portfolio_id
)"""

SNAPSHOT_LOAD_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT snapshot_dt, portfolio_id, file_name, json_extract_string(root, '$.name') AS root_name,
       TRY_CAST(json_extract(root, '$.values[0].rawValue') AS DOUBLE) AS root_value,
       CAST(coalesce(json_array_length(root, '$.subLines'), 0) AS INTEGER) AS lines
FROM snaps"""

_LEVEL1 = f"""{SNAPSHOTS_CTE},
l1 AS (
  SELECT s.snapshot_dt, s.portfolio_id, TRY_CAST(json_extract(s.root, '$.values[0].rawValue') AS DOUBLE) AS root_value,
         CAST(k.key AS INTEGER) AS position, json_extract_string(k.value, '$.name') AS line_name,
         TRY_CAST(json_extract(k.value, '$.values[0].rawValue') AS DOUBLE) AS value
  FROM snaps s, json_each(s.root, '$.subLines') k
)"""

ALLOCATION_BREAKDOWN_SQL = f"WITH {_LEVEL1}\nSELECT snapshot_dt, portfolio_id, position, line_name, value FROM l1"

ALLOCATION_LINE_AT_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT snapshot_dt, portfolio_id, CAST(coalesce(json_array_length(root, '$.subLines'), 0) AS INTEGER) AS child_count,
       json_extract_string(root, '$.subLines[3].name') AS line_name,
       TRY_CAST(json_extract(root, '$.subLines[3].values[0].rawValue') AS DOUBLE) AS value
FROM snaps"""

_TREE = f"""{SNAPSHOTS_CTE},
tree AS (
  WITH RECURSIVE t(snapshot_dt, portfolio_id, node, pos_path, depth, name_path) AS (
    SELECT snapshot_dt, portfolio_id, root, '0', 0, json_extract_string(root, '$.name') FROM snaps
    UNION ALL
    SELECT t.snapshot_dt, t.portfolio_id, k.value, t.pos_path || '.' || k.key, t.depth + 1,
           concat_ws(' / ', t.name_path, json_extract_string(k.value, '$.name'))
    FROM t, json_each(t.node, '$.subLines') k
  )
  SELECT snapshot_dt, portfolio_id, pos_path, depth, name_path, json_extract_string(node, '$.name') AS name,
         TRY_CAST(json_extract(node, '$.values[0].rawValue') AS DOUBLE) AS value,
         TRY_CAST(json_extract(node, '$.values[1].rawValue') AS DOUBLE) AS weight,
         CAST(coalesce(json_array_length(node, '$.subLines'), 0) AS INTEGER) AS children
  FROM t
)"""

FLATTEN_ALLOCATION_TREE_SQL = f"WITH {_TREE}\nSELECT * FROM tree"

ALLOCATION_TREE_CONSISTENCY_SQL = f"""WITH {_TREE},
kids AS (
  SELECT snapshot_dt, portfolio_id, regexp_replace(pos_path, '\\.[0-9]+$', '') AS parent_path,
         sum(value) AS child_sum, CAST(count(*) - count(value) AS INTEGER) AS missing_children, count(*) AS n
  FROM tree WHERE depth > 0 GROUP BY 1, 2, 3
)
SELECT p.snapshot_dt, p.portfolio_id, p.pos_path, p.value, k.child_sum, k.missing_children,
       coalesce(p.value IS NOT NULL AND k.missing_children = 0 AND abs(p.value - k.child_sum) <= 0.01 * k.n, false) AS ok
FROM tree p JOIN kids k ON k.snapshot_dt = p.snapshot_dt AND k.portfolio_id = p.portfolio_id
  AND k.parent_path = p.pos_path"""

MONEY_MARKET_SHARE_SQL = f"""WITH {_LEVEL1}
SELECT s.snapshot_dt, s.portfolio_id, coalesce(m.v, 0) AS money_market_value,
       CASE WHEN TRY_CAST(json_extract(s.root, '$.values[0].rawValue') AS DOUBLE) <> 0
            THEN coalesce(m.v, 0) / TRY_CAST(json_extract(s.root, '$.values[0].rawValue') AS DOUBLE) END AS share
FROM snaps s LEFT JOIN (SELECT snapshot_dt, portfolio_id, sum(value) AS v FROM l1 WHERE line_name = 'Money Market'
                        GROUP BY 1, 2) m USING (snapshot_dt, portfolio_id)"""

ASSET_CLASS_WEIGHTS_SQL = f"""WITH {_LEVEL1},
tot AS (SELECT snapshot_dt, sum(TRY_CAST(json_extract(root, '$.values[0].rawValue') AS DOUBLE)) AS total FROM snaps
        WHERE TRY_CAST(json_extract(root, '$.values[0].rawValue') AS DOUBLE) > 0 GROUP BY 1)
SELECT l1.snapshot_dt, l1.line_name AS asset_class, sum(value) AS total_value, sum(value) / tot.total AS weight,
       count(DISTINCT CASE WHEN value > 0 THEN portfolio_id END) AS holders
FROM l1 JOIN tot USING (snapshot_dt) WHERE l1.root_value > 0 GROUP BY l1.snapshot_dt, l1.line_name, tot.total"""

_CLASS_WEIGHTS = f"""{_LEVEL1},
cw AS (SELECT snapshot_dt, portfolio_id, line_name AS asset_class, sum(value) / max(root_value) AS weight
       FROM l1 WHERE root_value > 0 GROUP BY 1, 2, 3),
recs AS (SELECT snapshot_dt, portfolio_id FROM snaps
         WHERE TRY_CAST(json_extract(root, '$.values[0].rawValue') AS DOUBLE) > 0)"""

ALLOCATION_DRIFT_SQL = f"""WITH {_CLASS_WEIGHTS},
pairs AS (SELECT portfolio_id, snapshot_dt,
                 lag(snapshot_dt) OVER (PARTITION BY portfolio_id ORDER BY snapshot_dt) AS prev_dt FROM recs),
names AS (
  SELECT p.portfolio_id, p.prev_dt, p.snapshot_dt, c.asset_class FROM pairs p JOIN cw c
    ON c.portfolio_id = p.portfolio_id AND c.snapshot_dt = p.snapshot_dt WHERE p.prev_dt IS NOT NULL
  UNION
  SELECT p.portfolio_id, p.prev_dt, p.snapshot_dt, c.asset_class FROM pairs p JOIN cw c
    ON c.portfolio_id = p.portfolio_id AND c.snapshot_dt = p.prev_dt WHERE p.prev_dt IS NOT NULL
)
SELECT n.portfolio_id, n.prev_dt, n.snapshot_dt, n.asset_class,
       CASE WHEN a.asset_class IS NULL THEN 0 ELSE a.weight END AS prev_weight,
       CASE WHEN b.asset_class IS NULL THEN 0 ELSE b.weight END AS weight,
       (CASE WHEN b.asset_class IS NULL THEN 0 ELSE b.weight END)
         - (CASE WHEN a.asset_class IS NULL THEN 0 ELSE a.weight END) AS drift
FROM names n
LEFT JOIN cw a ON a.portfolio_id = n.portfolio_id AND a.snapshot_dt = n.prev_dt AND a.asset_class = n.asset_class
LEFT JOIN cw b ON b.portfolio_id = n.portfolio_id AND b.snapshot_dt = n.snapshot_dt AND b.asset_class = n.asset_class"""

COHORT_ALLOCATION_PROFILE_SQL = f"""WITH {_CLASS_WEIGHTS},
pf AS (SELECT DISTINCT portfolio_id, strategy, risk_level FROM portfolio WHERE strategy IS NOT NULL
       AND risk_level IS NOT NULL),
g AS (SELECT r.snapshot_dt, pf.strategy, pf.risk_level, count(*) AS portfolios FROM recs r JOIN pf USING (portfolio_id)
      GROUP BY 1, 2, 3)
SELECT g.snapshot_dt, g.strategy, g.risk_level, c.asset_class, sum(coalesce(c.weight, 0)) / g.portfolios AS avg_weight,
       g.portfolios
FROM cw c JOIN pf USING (portfolio_id)
JOIN g ON g.snapshot_dt = c.snapshot_dt AND g.strategy = pf.strategy AND g.risk_level = pf.risk_level
GROUP BY g.snapshot_dt, g.strategy, g.risk_level, c.asset_class, g.portfolios"""

PAYLOAD_KEY_INVENTORY_SQL = r"""
WITH RECURSIVE rec AS (
  SELECT row_number() OVER () AS rid, payload FROM allocation_snapshot
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.resultLine') = 'OBJECT'
),
t(rid, node, depth) AS (
  SELECT rid, json_extract(payload, '$.resultLine'), 0 FROM rec
  UNION ALL
  SELECT t.rid, k.value, t.depth + 1 FROM t, json_each(t.node, '$.subLines') k
),
keys AS (
  SELECT DISTINCT rid, 'payload' AS scope, unnest(json_keys(payload)) AS key_name FROM rec
  UNION
  SELECT DISTINCT rid, CASE WHEN depth = 0 THEN 'root' ELSE 'line' END, unnest(json_keys(node)) FROM t
  WHERE json_type(node) = 'OBJECT'
)
SELECT scope, key_name, count(*) AS records FROM keys GROUP BY 1, 2"""

FUND_EXPOSURE_SQL = f"""WITH {_TREE},
held AS (SELECT snapshot_dt, name AS fund, portfolio_id, sum(coalesce(value, 0)) AS v FROM tree
         WHERE depth > 0 AND children = 0 GROUP BY 1, 2, 3)
SELECT snapshot_dt, fund, sum(v) AS total_value, count(*) FILTER (v > 0) AS holders,
       CASE WHEN sum(v) <> 0 THEN max(v) / sum(v) END AS largest_share
FROM held GROUP BY 1, 2"""

SNAPSHOT_FILE_SUMMARY_SQL = r"""
SELECT file_name, CAST(try_strptime(regexp_extract(file_name, 'allocation_(\d{8})_', 1), '%Y%m%d') AS DATE) AS snapshot_dt,
       count(*) AS records,
       count(*) FILTER (NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload, '$.resultLine') = 'OBJECT' END, false))
         AS invalid
FROM allocation_snapshot GROUP BY 1, 2"""

REBALANCING_TRADES_SQL = f"""WITH {_CLASS_WEIGHTS},
roots AS (SELECT snapshot_dt, portfolio_id, TRY_CAST(json_extract(root, '$.values[0].rawValue') AS DOUBLE) AS root_value
          FROM snaps WHERE root_value > 0),
pairs AS (
  SELECT r.snapshot_dt, r.portfolio_id, m.portfolio_id AS model_id, r.root_value
  FROM (SELECT DISTINCT portfolio_id, strategy, risk_level FROM portfolio) p
  JOIN id_label l ON l.id_kind = 'portfolio_id' AND l.label = 'Model ' || p.strategy || ' ' || p.risk_level
    AND l.id_value <> p.portfolio_id
  JOIN roots r ON r.portfolio_id = p.portfolio_id
  JOIN roots m ON m.portfolio_id = l.id_value AND m.snapshot_dt = r.snapshot_dt),
sides AS (
  SELECT p.*, asset_class, coalesce(weight, 0) AS weight, 0 AS target
  FROM pairs p JOIN cw ON cw.portfolio_id = p.portfolio_id AND cw.snapshot_dt = p.snapshot_dt
  UNION ALL
  SELECT p.*, asset_class, 0, coalesce(weight, 0)
  FROM pairs p JOIN cw ON cw.portfolio_id = p.model_id AND cw.snapshot_dt = p.snapshot_dt)
SELECT snapshot_dt, portfolio_id, asset_class, sum(weight) AS weight, sum(target) AS target_weight,
       (sum(target) - sum(weight)) * any_value(root_value) AS trade
FROM sides GROUP BY 1, 2, 3"""
