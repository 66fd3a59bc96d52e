"""Registry scan: reads the registry tables with declared schemas, bound by name."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from segmenta.schemas import TABLE_SCHEMAS


class MissingColumnError(ValueError):
    """An input table lacks a column its declared schema requires."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Bind `df` to the declared schema of table `name` by column name.

    Fails when a declared column is absent; extra columns are dropped. Text
    columns are cast to string, so a numeric-looking id never loses its zeros
    once it is text; numeric columns use ``try_cast`` so bad text gives null.
    """
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"table {name} lacks declared columns {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if src != f.dataType:
            c = c.cast(f.dataType) if isinstance(f.dataType, (T.StringType, T.ArrayType)) \
                else c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, verify: bool = False) -> DataFrame:
    """Read one registry table stored at `path` and bind it to its declared schema.

    Parquet is read with the declared schema directly (no footer inference;
    columns bind by name). With `verify`, the stored columns are checked
    first and a missing declared column fails the read. CSV is read with a
    header and no type inference (every column text), then bound by name.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "csv":
        df = reader.option("header", "true").option("inferSchema", "false").csv(path)
        return conform(df, name)
    if verify:
        return conform(reader.format(fmt).load(path), name)
    return reader.schema(TABLE_SCHEMAS[name]).format(fmt).load(path)


@dataclass
class Registry:
    """The registry tables as lazy DataFrames."""

    estabelecimentos: DataFrame
    empresas: DataFrame
    simples: DataFrame
    socios: DataFrame
    municipios: DataFrame
    cnaes: DataFrame
    naturezas_juridicas: DataFrame
    qualificacoes: DataFrame
    motivos: DataFrame
    rais: DataFrame | None = None
    snapshot: DataFrame | None = None
    planos: DataFrame | None = None
    paises: DataFrame | None = None

    def replace(self, **changes: DataFrame) -> "Registry":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Registry(**values)


REQUIRED = ["estabelecimentos", "empresas", "simples", "socios", "municipios", "cnaes",
            "naturezas_juridicas", "qualificacoes", "motivos"]
OPTIONAL = ["rais", "snapshot", "planos", "paises"]


def _read_optional(spark: SparkSession, path: str, name: str, verify: bool) -> DataFrame | None:
    try:
        return read_table(spark, path, name, verify=verify)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def load_registry(spark: SparkSession, folder: str, tables: list[str] | None = None,
                  verify: bool = True) -> Registry:
    """Load the registry stored as ``{folder}/{table}.parquet``.

    `tables` names the optional tables to read (all by default; a missing
    one is None). Tables are bound lazily: nothing is scanned until an action
    runs. With `verify`, every table's stored columns are looked up first and a
    missing declared column fails the load instead of giving nulls.
    """
    wanted = OPTIONAL if tables is None else tables

    def read(name: str) -> DataFrame | None:
        path = f"{folder}/{name}.parquet"
        if name in REQUIRED:
            return read_table(spark, path, name, verify=verify)
        return _read_optional(spark, path, name, verify) if name in wanted else None

    names = REQUIRED + OPTIONAL
    with ThreadPoolExecutor(len(names)) as pool:
        return Registry(**dict(zip(names, pool.map(read, names))))
