"""Eval registry YAML files read as a table.

A registry is a folder tree of YAML files; each top-level key of a file is
an entry: an alias (``{"id": <target>}``) or an id entry whose ``args`` map
names its files. An overlay folder replaces a base file at the same relative
path as a whole. Files are listed and read by ``binaryFile`` (one task per
file) and parsed with PyYAML inside ``mapInPandas``; the overlay rule is a
``max(layer)`` per relative path.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from expframe.session import ship_package

REGISTRY_SCHEMA = ("layer int, path string, pos int, name string, id string, args map<string,string>, "
                   "eval_class string")


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for pdf in batches:
        rows = []
        for layer, rel, content in zip(pdf["layer"], pdf["rel"], pdf["content"]):
            try:
                doc = yaml.safe_load(bytes(content).decode("utf-8")) or {}
            except (yaml.YAMLError, UnicodeDecodeError):
                doc = {}
            if not isinstance(doc, dict):
                doc = {}
            for pos, (name, spec) in enumerate(doc.items()):
                spec = spec if isinstance(spec, dict) else {}
                args = spec.get("args")
                args = {str(k): None if v is None else str(v) for k, v in args.items()} if isinstance(args, dict) else None
                target = spec.get("id")
                rows.append((int(layer), rel, pos, str(name), None if target is None else str(target), args,
                             None if spec.get("class") is None else str(spec.get("class"))))
        yield pd.DataFrame(rows, columns=["layer", "path", "pos", "name", "id", "args", "eval_class"])


def read_registry(spark: SparkSession, base_dir: str, overlay_dir: str | None = None) -> DataFrame:
    """All entries of the YAML files under ``base_dir`` (layer 0) and ``overlay_dir`` (layer 1)."""
    ship_package(spark)
    layers = [(0, base_dir)] + ([(1, overlay_dir)] if overlay_dir else [])
    files = None
    for layer, root in layers:
        root_uri = root.rstrip("/")
        df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.yaml").load(root_uri)
              .select(F.lit(layer).alias("layer"), "path", "content"))
        # path relative to the layer's root, the same for a base file and its overlay
        df = df.withColumn("rel", F.regexp_extract("path", r"^.*?" + _escape(root_uri.split("://")[-1]) + r"/(.*)$", 1))
        files = df if files is None else files.unionByName(df)
    return files.select("layer", "rel", "content").mapInPandas(_entries, REGISTRY_SCHEMA)


def _escape(text: str) -> str:
    import re
    return re.escape(text)
