"""Build and search the product vector index. By default, jobs embed text with the source's word vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.algorithms.cells import fit_centroids, assign_cells
from aislewise.algorithms.clustering import assign_clusters, compute_cluster_centroids
from aislewise.algorithms.joins import lookup
from aislewise.algorithms.neighbors import APPROXIMATE_REACH
from aislewise.algorithms.ranking import last_per_group
from aislewise.clock import SNAPSHOT_TIME
from aislewise.functions.vectors import is_nonzero, squared_distance
from aislewise.operators import catalog, retrieval
from aislewise.operators.embedding import Embedder, TokenEmbedder
from aislewise.operators.retrieval import ProductIndex
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from aislewise.sources.tables import Source, read_table
from aislewise.sources.warehouse import (
    Table,
    WarehouseTarget,
    Warehouse,
    open_warehouse,
)

# Query used to smoke-test a newly built or synced index.
PROBE_TEXT = "casual summer denim"

_CENTERS_TABLE = "product_search_centers"


@dataclass(frozen=True)
class StoredIndex:
    """A warehouse-backed index of the source's products, with all ingested change feed records applied.

    Centroids are append-only and each index row references its own, so a failure between writes is safe.
    The index records its embedder's name. On a mismatch, reads and updates other than ``rebuild`` raise ``ValueError``.
    """

    warehouse: Warehouse
    source: Source
    embedder: Embedder

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        warehouse: WarehouseTarget,
        embedder: Embedder | None = None,
    ) -> StoredIndex:
        """Open the index in ``warehouse``, defaulting to ``source`` if that is itself a warehouse."""
        target = warehouse or (source if isinstance(source, Warehouse) else None)
        embedder = embedder or TokenEmbedder(read_table(spark, source, "token_vectors"))
        return cls(open_warehouse(spark, target), source, embedder)

    @property
    def table(self) -> Table:
        return self.warehouse.table("product_index", key=["product_id"])

    def catalog(self) -> DataFrame:
        """Return the products to index, with any ingested changes applied."""
        products = read_table(self.warehouse.spark, self.source, "products")
        return (
            catalog.apply_product_changes(products, self._changes.read())
            if self._changes.exists()
            else products
        )

    def read(self) -> ProductIndex:
        """Read the stored index, building it first if it does not exist."""
        if not self.table.exists():
            return self.rebuild()
        return ProductIndex(
            self._rows(), self.warehouse.read(_CENTERS_TABLE), self.embedder
        )

    def rebuild(self) -> ProductIndex:
        """Embed the full catalog, fit new centroids and assign products to cells."""
        rows = materialize(retrieval.build_index(self.catalog(), self.embedder))
        self._store(assign_cells(rows, self._new_centers(rows)))
        return self.read()

    def refresh(self) -> ProductIndex:
        """Sync the index with the catalog, embedding only new text. An up-to-date index is not rewritten."""
        if not self.table.exists():
            return self.rebuild()
        products = self.catalog()
        existing_rows = self._rows()
        if not retrieval.is_index_current(existing_rows, products):
            self._store(
                self._placed(retrieval.reindex(products, existing_rows, self.embedder))
            )
        return self.read()

    def apply_changes(self, change_feed: DataFrame, batch_id: int | None) -> None:
        """Apply one change feed batch. Replays are idempotent, as they resolve to the same latest changes."""
        existing_rows = self._rows()
        batch_changes = materialize(
            last_per_group(
                catalog.drop_preimages(change_feed), ["product_id"], ["change_id"]
            )
        )
        self._changes.upsert(batch_changes, batch_id)
        latest_changes = materialize(
            self._changes.read().join(batch_changes, "product_id", "semi")
        )
        rows = retrieval.reindex(
            catalog.get_active_products(latest_changes), existing_rows, self.embedder
        )
        self.table.upsert(
            self._placed(rows),
            batch_id,
            latest_changes.filter(F.col("change_type") == "delete"),
        )

    @property
    def _changes(self) -> Table:
        return self.warehouse.table(
            "product_index_changes", key=["product_id"], precedence=["change_id"]
        )

    def _rows(self) -> DataFrame:
        rows = self.table.read()
        stored_embedder_name = rows.schema["vector"].metadata.get(
            "embedder", self.embedder.name
        )
        if stored_embedder_name != self.embedder.name:
            raise ValueError(
                f"{self.table.folder} was embedded with {stored_embedder_name}, not {self.embedder.name}; "
                "pass that embedder, or run build_product_index with this one"
            )
        return rows

    def _store(self, rows: DataFrame) -> None:
        self.table.replace(
            rows.withMetadata("vector", {"embedder": self.embedder.name})
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        index, rows = self.read(), materialize(rows)
        active_centroids = materialize(
            index.centers.join(index.rows.select("cell").distinct(), "cell", "semi")
        )
        return assign_cells(
            rows,
            self._new_centers(rows) if active_centroids.isEmpty() else active_centroids,
        )

    def _new_centers(self, rows: DataFrame) -> DataFrame:
        centroids = fit_centroids(rows)
        self.warehouse.table(_CENTERS_TABLE, key=["cell"]).upsert(centroids)
        return centroids


def build_product_index(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    text: str = PROBE_TEXT,
) -> DataFrame:
    """Write each product's description embedding and cell assignment, and score the products against a test query."""
    index = StoredIndex.open(spark, source, warehouse, embedder).rebuild()
    return retrieval.probe_index(index.rows, text, index.embedder)


def similar_products(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Find the five nearest products for each search term from the past week, using exact search."""
    searches = retrieval.filter_recent_searches(
        read_table(spark, source, "clickstream_events"), as_of
    )
    index = StoredIndex.open(spark, source, warehouse, embedder).refresh()
    matches = index.search(searches.select(F.col("search_term").alias("query_text")))
    return matches.withColumnRenamed("query_text", "search_term")


def search_term_matches(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find five products semantically similar to each customer's latest searches, using approximate search."""
    queries, index = run_concurrently(
        spark,
        lambda: materialize(
            retrieval.build_search_term_queries(
                read_table(spark, source, "clickstream_events"), as_of
            )
        ),
        StoredIndex.open(spark, source, warehouse, embedder).refresh,
    )
    return retrieval.match_customers(queries, index, reach=reach)


def new_arrival_matches(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Find the five new arrivals most similar to each customer's preferred categories."""
    stored_index = StoredIndex.open(spark, source, warehouse, embedder)
    index = stored_index.refresh()
    new_arrivals = index.rows.join(
        retrieval.filter_new_arrivals(stored_index.catalog(), as_of),
        "product_id",
        "semi",
    )
    queries = retrieval.build_preference_queries(
        read_table(spark, source, "customer_profiles")
    )
    return retrieval.match_customers(queries, replace(index, rows=new_arrivals)).drop(
        "query_text"
    )


def approx_product_neighbors(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    reach: float = APPROXIMATE_REACH,
) -> DataFrame:
    """Find five approximate nearest neighbors for each product."""
    return retrieval.find_product_neighbors(
        StoredIndex.open(spark, source, warehouse, embedder).refresh(), reach=reach
    )


def product_index_cells(
    spark: SparkSession,
    source: Source,
    *,
    warehouse: WarehouseTarget = None,
    embedder: Embedder | None = None,
    cells: int = 16,
) -> DataFrame:
    """Write the index clustered into cells, and return each product's squared distance to its cell's centroid."""
    stored_index = StoredIndex.open(spark, source, warehouse, embedder)
    index_rows = (
        stored_index.refresh().rows.drop("cell", "angle").filter(is_nonzero("vector"))
    )
    clustered = stored_index.warehouse.replace(
        "product_index_by_cell", assign_clusters(index_rows, cells, "cell"), ["cell"]
    )
    centroids = stored_index.warehouse.replace(
        "product_index_centers", compute_cluster_centroids(clustered, "cell")
    )
    distance = squared_distance("vector", "center").alias("distance")
    return lookup(clustered, centroids, "cell").select("product_id", "cell", distance)
