"""Category dictionaries, encoding, scaling, assembly and the keyed split.

Dictionaries map each category to a 0-based index, most frequent first and
ties in code-point order, fitted with one distributed count per
``(column, value)``. The most frequent categories of a column (up to
``head_size``) are applied as an in-plan map literal: one projection, no
join. A column with more categories keeps the rest, its tail, as a
dictionary table indexed by a distributed ranking; only rows holding a value
outside the head are joined to it, so a hot category never lands in one task. Encoded columns
carry ML nominal metadata, so tree models treat them as categories. Values
absent from a dictionary get the index equal to its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwise.functions import as_value, col, column_types, is_numeric, is_string, is_train_row, resolve_columns
from tabwise.operators.profile import value_counts
from tabwise.operators.quantiles import exact_quantiles
from tabwise.operators.ranking import global_rank
from tabwise.operators.stateful import StatEstimator, StatModel, param

#: Categories per column applied as an in-plan literal, which is searched entry
#: by entry; the rest of a column's dictionary becomes a table.
HEAD_SIZE = 300
#: Distinct non-matching keys that rows without a tail value are spread over.
_SPREAD = 4096


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, category, idx, n)``: the dictionary of each string column.

    Counting is a partial aggregation; the per-column positions come from a
    global ordered rank, so no column's categories are sorted in one task.
    """
    chosen = resolve_columns(df, cols)
    counts = value_counts(df, chosen)
    ranked = global_rank(counts, [F.col("column_name"), F.col("n").desc(), F.col("value")])
    first = ranked.groupBy("column_name").agg(F.min("rank").alias("first"))
    return (ranked.join(F.broadcast(first), "column_name")
                  .select("column_name", F.col("value").alias("category"),
                          (F.col("rank") - F.col("first")).cast("bigint").alias("idx"),
                          F.col("n").cast("bigint").alias("n")))


def order_categories(counts: dict[str, int]) -> list[str]:
    """Categories by descending count, ties in code-point order."""
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def fit_modes_and_dictionaries(df: DataFrame, cols: Sequence[str], *, fill: Sequence[str] | None = None,
                               where=None, always: Sequence[str] = (), head_size: int = HEAD_SIZE,
                               tail_dir: str | None = None):
    """Modes and mode-filled dictionaries from one distributed count.

    Returns ``(modes, heads, tails)``. A column's mode is its most frequent
    non-null value, lowest in code-point order on ties; for the ``fill``
    columns (default all) NULLs then count as the mode, which gives the
    dictionary of the filled column. ``heads`` holds each column's first
    ``head_size`` categories in index order; ``tails`` maps a column with
    more categories to ``{"path", "size"}`` of a table ``(value, idx)``
    holding the rest, written under ``tail_dir``. ``where`` limits the rows
    counted for every column except those in ``always``, the class labels,
    whose dictionaries never have a tail: a classifier holds all classes anyway.
    """
    from tabwise.session import work_dir

    work_dir(df.sparkSession)
    chosen = resolve_columns(df, cols)
    fill = set(chosen if fill is None else fill)
    cells = []
    for c in chosen:
        name = F.lit(c) if where is None or c in always else F.when(where, F.lit(c))
        cells.append(F.struct(name.alias("column_name"), col(c).cast("string").alias("value")))
    long = df.select(F.inline(F.array(*cells))).where(F.col("column_name").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    sizes = {r["column_name"]: int(r["m"]) for r in
             counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("m")).collect()}
    small = [c for c in chosen if c in always or sizes.get(c, 0) <= head_size + 1]
    large = [c for c in chosen if c not in small]
    counts: dict[str, dict] = {c: {} for c in chosen}
    if small:
        for r in counted.where(F.col("column_name").isin(small)).collect():
            counts[r["column_name"]][r["value"]] = int(r["n"])
    modes, heads, tails = {}, {}, {}
    for c in small:
        present = {v: n for v, n in counts[c].items() if v is not None}
        mode = min(present.items(), key=lambda kv: (-kv[1], kv[0]))[0] if present else None
        modes[c] = mode
        if c in fill and mode is not None and None in counts[c]:
            present[mode] += counts[c][None]
        heads[c] = order_categories(present)
    for c in large:
        modes[c], heads[c], tails[c] = _split_dictionary(counted, c, c in fill, head_size, tail_dir)
    return modes, heads, tails


def _split_dictionary(counted: DataFrame, c: str, fill: bool, head_size: int, tail_dir: str | None):
    """Mode, literal head and tail table of one column with many categories."""
    from tabwise.session import new_run_dir

    mine = counted.where(F.col("column_name") == c)
    present = mine.where(F.col("value").isNotNull())
    best = present.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))).first()[0]
    mode = best["value"] if best is not None else None
    nulls = mine.where(F.col("value").isNull()).agg(F.sum("n")).first()[0] or 0
    filled = present
    if fill and mode is not None and nulls:
        filled = present.withColumn("n", F.col("n") + F.when(F.col("value") == mode, F.lit(nulls)).otherwise(0))
    head = [r["value"] for r in filled.orderBy(F.col("n").desc(), F.col("value")).limit(head_size).collect()]
    tail = filled.join(filled.sparkSession.createDataFrame([(v,) for v in head], "value string"), "value",
                       "left_anti")
    ranked = global_rank(tail, [F.col("n").desc(), F.col("value")])
    path = f"{tail_dir or new_run_dir(counted.sparkSession, 'dictionaries')}/{hashlib.md5(c.encode()).hexdigest()}"
    ranked.select("value", (F.col("rank") - 1 + len(head)).cast("double").alias("idx")) \
          .write.mode("overwrite").parquet(path)
    size = len(head) + ranked.count()
    return mode, head, {"path": path, "size": size}


def encode_columns(df: DataFrame, values: dict[str, Column], heads: dict, tails: dict, *,
                   unseen: dict[str, str] | None = None, metadata: dict[str, dict] | None = None) -> DataFrame:
    """Add the encoded index of each ``values`` expression as a double column.

    ``values`` maps an output name to the (already mode-filled) text to
    encode; ``heads``/``tails`` are the dictionaries by output name. Head
    categories come from a literal map. Only rows that hold a value outside
    the head of a column with a tail are joined with its table; all others are
    encoded where they are and never shuffled, however large the table is.
    That reads ``df`` twice, so it must give the same rows each time. A stream's
    rows are joined together, as its state must not be kept twice.
    """
    unseen, metadata = unseen or {}, metadata or {}
    sizes = {n: tails[n]["size"] if n in tails else len(heads[n]) for n in values}
    rare = [F.coalesce(~v.isin(heads[n]), F.lit(False)) for n, v in values.items() if n in tails]
    if rare and not df.isStreaming:
        looked_up = reduce(or_, rare)
        out = _encoded(df.where(~looked_up), values, heads, {}, sizes, unseen).unionByName(
            _encoded(df.where(looked_up), values, heads, tails, sizes, unseen))
    else:
        out = _encoded(df, values, heads, tails, sizes, unseen)
    return out.select(*[col(c).alias(c, metadata=metadata[c]) if c in metadata else col(c) for c in out.columns])


def _encoded(df: DataFrame, values: dict[str, Column], heads: dict, tails: dict, sizes: dict, unseen: dict) -> DataFrame:
    out = df
    for name, v in values.items():
        miss = "null" if unseen.get(name) == "null" else "extra"
        idx = encode_expr(v, heads[name], unseen="null")
        if name in tails:
            out = _join_tail(out, name, v, idx, tails[name], miss)
        else:
            out = out.withColumn(name, idx if miss == "null" else F.when(v.isNotNull(), F.coalesce(idx, F.lit(float(sizes[name])))))
    return out


def _join_tail(df: DataFrame, name: str, v: Column, idx: Column, tail: dict, miss: str) -> DataFrame:
    spark = df.sparkSession
    table = spark.read.parquet(tail["path"]).select(F.col("value").alias(f"_tv_{name}"),
                                                    F.col("idx").alias(f"_ti_{name}"))
    needs = idx.isNull() & v.isNotNull()
    # Rows that need no lookup get a key that matches nothing, spread over
    # many values so they do not pile into one task.
    spread = F.concat(F.lit("\u0000"), (F.abs(F.xxhash64(*[col(c) for c in df.columns])) % _SPREAD).cast("string"))
    staged = df.withColumn(f"_hi_{name}", idx).withColumn(f"_tk_{name}", F.when(needs, v).otherwise(spread)) \
               .withColumn(f"_nn_{name}", v.isNotNull())
    joined = staged.join(table, F.col(f"_tk_{name}") == F.col(f"_tv_{name}"), "left")
    found = F.coalesce(F.col(f"_hi_{name}"), F.col(f"_ti_{name}"))
    enc = found if miss == "null" else F.when(F.col(f"_nn_{name}"), F.coalesce(found, F.lit(float(tail["size"]))))
    out = [enc.alias(name) if c == name else col(c) for c in df.columns]
    if name not in df.columns:
        out.append(enc.alias(name))
    return joined.select(*out)


def nominal_metadata(name: str, size: int) -> dict:
    """ML attribute metadata for a nominal column with ``size`` values."""
    return {"ml_attr": {"type": "nominal", "name": name, "num_vals": size}}


def encode_expr(c: Column, categories: Sequence[str], *, unseen: str = "extra") -> Column:
    """Index of ``c`` in ``categories`` as double. NULL stays NULL; a value
    not in the list gives ``len(categories)`` (``unseen='extra'``) or NULL."""
    if not categories:
        mapped = F.lit(None).cast("double")
    else:
        lookup = F.create_map(*[x for i, v in enumerate(categories) for x in (F.lit(v), F.lit(float(i)))])
        mapped = F.try_element_at(lookup, c)
    if unseen == "extra":
        return F.when(c.isNotNull(), F.coalesce(mapped, F.lit(float(len(categories)))))
    return mapped


class CategoryEncoder(StatEstimator):
    """Mode-fills and index-encodes string columns in place.

    Fitting learns each column's mode and, after NULLs become the mode, its
    dictionary, in one distributed count. Use
    :meth:`CategoryEncoderModel.without_fill` to apply the dictionaries
    while keeping NULLs in some columns (such as a label).
    """

    inputCols = param("inputCols", "string columns to encode")
    headSize = param("headSize", "categories per column kept as literals")
    _defaults = {"headSize": HEAD_SIZE}

    def __init__(self, inputCols: list[str] | None = None, headSize: int | None = None):
        super().__init__(inputCols=inputCols, headSize=headSize)

    def _fit(self, df: DataFrame) -> "CategoryEncoderModel":
        cols = resolve_columns(df, self.get("inputCols"))
        modes, heads, tails = fit_modes_and_dictionaries(df, cols, head_size=self.get("headSize"))
        return CategoryEncoderModel(modes=modes, dictionaries=heads, tails=tails)


def _tail_path(model_path: str, column: str) -> str:
    return f"{model_path}/tails/{hashlib.md5(column.encode()).hexdigest()}"


class _DictionaryWriter(DefaultParamsWriter):
    def __init__(self, instance: DictionaryModel):
        super().__init__(instance)
        self._tails = instance.get("tails")

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for c, tail in self._tails.items():
            self.sparkSession.read.parquet(tail["path"]).write.parquet(_tail_path(path, c))


class _DictionaryReader(DefaultParamsReader):
    def load(self, path: str) -> DictionaryModel:
        model = super().load(path)
        return model._set(tails={c: {**tail, "path": _tail_path(path, c)} for c, tail in model.get("tails").items()})


class DictionaryModel(StatModel):
    """A model with dictionaries; tail tables are saved in its own folder, which may be moved."""

    tails = param("tails", "column name to the tail dictionary table and total size")

    def write(self) -> DefaultParamsWriter:
        return _DictionaryWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _DictionaryReader(cls)


class CategoryEncoderModel(DictionaryModel):
    """Applies learned modes and dictionaries in place."""

    modes = param("modes", "column name to mode")
    dictionaries = param("dictionaries", "column name to head categories in index order")
    _defaults = {"tails": {}}

    def __init__(self, modes: dict | None = None, dictionaries: dict | None = None, tails: dict | None = None):
        super().__init__(modes=modes, dictionaries=dictionaries, tails=tails)

    def without_fill(self, cols) -> "CategoryEncoderModel":
        """The same dictionaries with no mode fill for ``cols``."""
        modes = {k: v for k, v in self.get("modes").items() if k not in set(cols)}
        return CategoryEncoderModel(modes=modes, dictionaries=self.get("dictionaries"), tails=self.get("tails"))

    def _transform(self, df: DataFrame) -> DataFrame:
        modes, heads, tails = self.get("modes"), self.get("dictionaries"), self.get("tails")
        values, meta = {}, {}
        for c in df.columns:
            if c in heads:
                v = col(c).cast("string")
                if modes.get(c) is not None:
                    v = F.coalesce(v, F.lit(modes[c]))
                values[c] = v
                size = tails[c]["size"] if c in tails else len(heads[c])
                meta[c] = nominal_metadata(c, size + 1)
        return encode_columns(df, values, heads, tails, metadata=meta)


class ColumnScaler(StatEstimator):
    """Learns a shift and a divisor per numeric column.

    ``method='minmax'`` gives ``(x - min) / (max - min)`` and
    ``method='standard'`` gives ``(x - mean) / stddev_samp``, both over
    non-missing values. Results are not clipped. A zero or undefined divisor
    yields ``constantValue`` (NULL by default).
    """

    inputCols = param("inputCols", "columns to scale")
    method = param("method", "minmax or standard")
    constantValue = param("constantValue", "output for a column with no spread")
    _defaults = {"method": "minmax"}

    def __init__(self, inputCols: list[str] | None = None, method: str | None = None,
                 constantValue: float | None = None):
        super().__init__(inputCols=inputCols, method=method, constantValue=constantValue)

    def _fit(self, df: DataFrame) -> "ColumnScalerModel":
        method = self.get("method")
        if method not in ("minmax", "standard"):
            raise ValueError(f"unknown scaling method: {method!r}")
        types = column_types(df)
        cols = resolve_columns(df, self.get("inputCols"))
        for c in cols:
            if not is_numeric(types[c]):
                raise ValueError(f"column {c!r} is not numeric")
        if not cols:
            return ColumnScalerModel(shifts={}, divisors={})
        if method == "minmax":
            aggs = [x for i, c in enumerate(cols) for x in
                    (F.min(as_value(c, types[c])).alias(f"a{i}"), F.max(as_value(c, types[c])).alias(f"b{i}"))]
        else:
            aggs = [x for i, c in enumerate(cols) for x in
                    (F.avg(as_value(c, types[c])).alias(f"a{i}"), F.stddev_samp(as_value(c, types[c])).alias(f"b{i}"))]
        row = df.agg(*aggs).first()
        shifts, divisors = {}, {}
        for i, c in enumerate(cols):
            a, b = row[f"a{i}"], row[f"b{i}"]
            shifts[c] = a
            divisors[c] = None if a is None or b is None else (b - a if method == "minmax" else b)
        const = self.get("constantValue") if self.isSet("constantValue") else None
        return ColumnScalerModel(shifts=shifts, divisors=divisors, constantValue=const)


class ColumnScalerModel(StatModel):
    shifts = param("shifts", "column name to shift")
    divisors = param("divisors", "column name to divisor")
    constantValue = param("constantValue", "output for a column with no spread")

    def __init__(self, shifts: dict | None = None, divisors: dict | None = None,
                 constantValue: float | None = None):
        super().__init__(shifts=shifts, divisors=divisors, constantValue=constantValue)

    def _transform(self, df: DataFrame) -> DataFrame:
        shifts, divisors = self.get("shifts"), self.get("divisors")
        const = self.get("constantValue") if self.isSet("constantValue") else None
        types = column_types(df)
        out = []
        for c in df.columns:
            if c not in shifts:
                out.append(col(c))
                continue
            v = as_value(c, types[c])
            a, d = shifts[c], divisors[c]
            if a is None or d is None or d == 0:
                filler = F.lit(None).cast("double") if const is None else F.when(v.isNotNull(), F.lit(float(const)))
                out.append(filler.alias(c))
            else:
                out.append(((v - F.lit(float(a))) / F.lit(float(d))).alias(c))
        return df.select(*out)


class QuantileBinner(StatEstimator):
    """Learns up to ``bins`` ranges of about equal row counts per numeric column.

    Tree models get the number of a value's range instead of the value. They
    need as many bins as the largest dictionary has categories, and would
    otherwise give every numeric column that many candidate splits too.
    """

    inputCols = param("inputCols", "numeric columns without missing values")
    bins = param("bins", "most ranges per column")
    _defaults = {"bins": 64}

    def __init__(self, inputCols: list[str] | None = None, bins: int | None = None):
        super().__init__(inputCols=inputCols, bins=bins)

    def _fit(self, df: DataFrame) -> "QuantileBinnerModel":
        cols, bins = resolve_columns(df, self.get("inputCols")), self.get("bins")
        probs = [i / bins for i in range(1, bins)]
        found = exact_quantiles(df, {c: col(c) for c in cols}, probs, method="lower") if cols else {}
        return QuantileBinnerModel(cuts={c: sorted({v for v in vs if v is not None}) for c, vs in found.items()})


class QuantileBinnerModel(StatModel):
    """Replaces each value by how many of its column's cuts are at or below it."""

    cuts = param("cuts", "column name to increasing cuts")

    def __init__(self, cuts: dict | None = None):
        super().__init__(cuts=cuts)

    def _transform(self, df: DataFrame) -> DataFrame:
        cuts = {c: v for c, v in self.get("cuts").items() if v}
        if not cuts:
            return df
        binned = Bucketizer(splitsArray=[[-math.inf, *v, math.inf] for v in cuts.values()], inputCols=list(cuts),
                            outputCols=[f"_bin_{c}" for c in cuts], handleInvalid="keep").transform(df)
        # Without the metadata that would make the ranges categories without an order.
        return binned.select(*[col(f"_bin_{c}").alias(c, metadata={}) if c in cuts else col(c) for c in df.columns])


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale ``cols`` to ``(x - min) / (max - min)`` with the table's own range."""
    return ColumnScaler(inputCols=list(cols), method="minmax").fit(df).transform(df)


def standard_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Scale ``cols`` to ``(x - mean) / sample stddev``."""
    return ColumnScaler(inputCols=list(cols), method="standard").fit(df).transform(df)


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs numeric columns into one vector, keeping nominal metadata."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="error")


def feature_width_counts(df: DataFrame, features: str = "features") -> DataFrame:
    """``(width, row_count)``: rows per vector length, checked on every row."""
    c = col(features)
    width = F.size(vector_to_array(c)) if not _is_array(df, features) else F.size(c)
    return df.groupBy(width.cast("int").alias("width")).agg(F.count(F.lit(1)).alias("row_count"))


def _is_array(df: DataFrame, name: str) -> bool:
    from pyspark.sql.types import ArrayType
    return isinstance(column_types(df)[name], ArrayType)


def smallest_keys(df: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest distinct non-null keys.

    A top-k over rows (per partition, then merged) is widened until it holds
    ``n`` distinct keys, so repeated rows never force a full de-duplication.
    """
    want = max(n, 1) * 2
    while True:
        rows = df.select(col(key).alias("k")).where(F.col("k").isNotNull()).orderBy("k").limit(want).collect()
        keys = sorted({r["k"] for r in rows})
        if len(keys) >= n or len(rows) < want:
            return keys[:n]
        want *= 4


def feature_preview(df: DataFrame, key: str, n: int = 5, features: str = "features") -> DataFrame:
    """``(key, pos, value)`` for the vectors of the ``n`` smallest distinct keys."""
    c = col(features)
    arr = c if _is_array(df, features) else vector_to_array(c)
    keys = smallest_keys(df, key, n)
    picked = df.where(col(key).isin(keys)).select(col(key).alias(key), arr.alias("_arr")).dropDuplicates([key])
    return picked.select(col(key), F.posexplode("_arr").alias("pos", "value")) \
                 .select(col(key), F.col("pos").cast("int"), F.col("value").cast("double"))


def add_split(df: DataFrame, key: str, *, seed: int = 707, train_share: int = 8000,
              name: str = "split") -> DataFrame:
    """Append ``split`` = 'train' or 'test' from the keyed hash of ``key``."""
    return df.withColumn(name, F.when(is_train_row(col(key), seed, train_share), "train").otherwise("test"))


def clip_negative(features: str = "features") -> Column:
    """The vector column with negative elements raised to 0."""
    arr = vector_to_array(col(features))
    return array_to_vector(F.transform(arr, lambda x: F.greatest(x, F.lit(0.0))))
