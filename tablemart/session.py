"""Session helpers and run-scoped workspaces.

Jobs that write files or catalog objects take explicit paths and names.  The
:class:`Workspace` gives one run a private folder on shared storage and private
database names, so concurrent runs never see each other's tables.  The folder
is placed under the session's ``spark.checkpoint.dir`` (a location every
executor can reach), falling back to the warehouse directory when that setting
is absent.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tablemart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts if p])


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate data: ``spark.checkpoint.dir`` if set.

    Without that setting the warehouse serves, unless the session runs on a
    cluster and the warehouse is a local folder, which executors on other
    machines would not share: then this raises.
    """
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    check_shared(spark.sparkContext.master, warehouse)
    return _join(warehouse, "_tablemart")


def check_shared(master: str, folder: str) -> None:
    """Raise if a cluster's executors can't share the folder."""
    on_one_machine = master.startswith("local")
    if not on_one_machine and re.match(r"(file:|/|[^:]*$)", folder):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {folder} is local to one machine")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = _join(shared_root(spark), "checkpoints")
    sc.setCheckpointDir(root)
    return root


class Workspace:
    """A run's private folder and database namespace.

    ``path("detail")`` names a folder under the run's root; ``database("sales")``
    maps a logical database name to the physical one used in the catalog, and
    ``logical(name)`` maps it back for reports.
    """

    def __init__(self, spark: SparkSession, label: str = "run", root: str | None = None):
        self.spark = spark
        self.run_id = uuid.uuid4().hex[:12]
        safe = re.sub(r"[^0-9a-z_]", "_", label.lower())
        self.prefix = f"tm_{safe}_{self.run_id}_"
        self.root = _join(root or shared_root(spark), "runs", f"{safe}-{self.run_id}")

    def path(self, *parts: str) -> str:
        return _join(self.root, *parts)

    def database(self, logical: str) -> str:
        return self.prefix + logical.strip().lower()

    def table(self, logical_db: str, table: str) -> str:
        return f"`{self.database(logical_db)}`.`{table.strip().lower()}`"

    def database_location(self, logical: str) -> str:
        return self.path("warehouse", logical.strip().lower() + ".db")

    def create_database(self, logical: str) -> str:
        """Create the run's physical database (stored under the run folder)."""
        name = self.database(logical)
        loc = self.database_location(logical).replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{loc}'")
        return name

    def logical(self, physical_db: str) -> str | None:
        p = physical_db.lower()
        return p[len(self.prefix):] if p.startswith(self.prefix) else None

    def drop(self) -> None:
        """Drop the databases this run created, with their managed tables.

        Only names carrying this run's prefix are touched; call it once the
        DataFrames that read the run's tables are no longer needed.
        """
        for name in self.databases():
            self.spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")

    def databases(self) -> list[str]:
        """Physical databases of this run (catalog metadata, not data)."""
        return sorted(
            d.name for d in self.spark.catalog.listDatabases() if d.name.lower().startswith(self.prefix)
        )
