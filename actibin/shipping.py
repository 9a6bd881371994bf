"""Make this package importable by Python workers.

Pandas UDFs refer to functions of this package by name, so every Python
worker must be able to import it.  A zip of the package is written once per
application into the session's checkpoint folder (a shared folder on a
cluster) through the Hadoop file system API, and added with ``addPyFile``.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from .session import checkpoint_root

_shipped: set[str] = set()


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("actibin", os.path.relpath(full, pkg_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path, once per application."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    path = f"{checkpoint_root(spark).rstrip('/')}/actibin-{app}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(path)
    _shipped.add(app)
