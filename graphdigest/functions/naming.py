"""Column expressions that derive node names from a label catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdigest.runtime.joins import lookup_join
from graphdigest.runtime.staging import StagedFrame, stage

# Fallback display name for unnamed nodes.
UNKNOWN_NAME = "Unknown"

# Catalogs with up to this many labels are inlined in the query plan as literals. Larger ones are joined.
MAX_INLINE_LABELS = 200

# SQL that emits one row per distinct, non-null ``label`` of a node. The common single-label case skips deduplication.
EXPLODE_LABELS_SQL = "explode(IF(size(labels) = 1 AND labels[0] IS NOT NULL, labels, array_distinct(array_compact(labels)))) AS label"


def node_kind() -> Column:
    """Return a node's first label, or an empty string if it has none."""
    return F.expr("coalesce(get(labels, 0), '')")


def caption_label(caption_col: str) -> Column:
    """Extract the label before a caption's first colon."""
    return F.expr(f"substring_index({caption_col}, ':', 1)")


def caption_name(caption_col: str) -> Column:
    """Extract the name after a caption's first colon. The name may itself contain colons."""
    return F.expr(f"substring({caption_col}, instr({caption_col}, ':') + 1)")


class Naming:
    """Compiles a label catalog into expressions over ``node_id``, ``labels`` and ``props``.

    Names are then resolved by a projection in the node table scan, with no join.
    Apply the expressions to the DataFrame returned by ``prepared``.
    """

    def __init__(self, default_properties: Mapping[str, str | None]) -> None:
        """Initialize from a mapping of label to naming property, in catalog order."""
        self._labels = F.lit(list(default_properties)).cast("array<string>")
        property_keys = F.lit(list(default_properties.values())).cast("array<string>")
        self._keys = F.map_from_arrays(self._labels, property_keys)

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> Naming:
        """Build an instance from a DataFrame with ``label``, ``pos`` and ``default_property`` columns."""
        entries = catalog.selectExpr("pos", "label", "default_property")
        rows = entries.orderBy("pos").take(MAX_INLINE_LABELS + 1)
        if len(rows) > MAX_INLINE_LABELS:
            return _JoinedNaming(stage(entries))
        return cls({row.label: row.default_property for row in rows})

    def prepared(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes with any helper columns the expressions require."""
        return nodes

    def _first_listed(self, candidates: Column) -> Column:
        """Return the candidate that comes first in catalog order, or null if none is in the catalog."""
        return F.get(F.array_intersect(self._labels, candidates), 0)

    def name_under(self, label: Column) -> Column:
        """Return the node's value for the naming property of ``label``, or null if the property or value is missing."""
        return F.try_element_at("props", F.try_element_at(self._keys, label))

    def display_name(self) -> Column:
        """Return the name used in text output, based on the node's first catalog label. May be null."""
        label = self._first_listed(F.col("labels"))
        return F.when(
            F.arrays_overlap("labels", self._labels), self.name_under(label)
        ).otherwise(UNKNOWN_NAME)

    def caption(self) -> Column:
        """Return the ``Label:name`` caption shown on paths, using the node's own first label, or null if it has none.

        Nodes with no catalog label fall back to a property whose key matches a catalog label, then to their ID.
        """
        catalog_name = F.coalesce(
            self.name_under(self._first_listed(F.col("labels"))), F.lit(UNKNOWN_NAME)
        )
        fallback_key = self._first_listed(
            F.expr("map_keys(map_filter(props, (key, value) -> value IS NOT NULL))")
        )
        fallback_name = F.coalesce(
            F.try_element_at("props", fallback_key), F.expr("CAST(node_id AS string)")
        )
        name = F.when(F.arrays_overlap("labels", self._labels), catalog_name).otherwise(
            fallback_name
        )
        return F.concat(F.expr("get(labels, 0)"), F.lit(":"), name)


class _JoinedNaming(Naming):
    """Resolves names from a large catalog by joining each node to only the entries for its labels and property keys."""

    def __init__(self, catalog: StagedFrame) -> None:
        self._catalog = catalog
        self._labels = F.expr("coalesce(entries.label, array())")
        self._keys = F.expr("map_from_arrays(entries.label, entries.default_property)")

    def prepared(self, nodes: DataFrame) -> DataFrame:
        """Look up catalog entries once per node shape (its set of labels and property keys).

        There are usually few distinct shapes, in which case the nodes are not shuffled.
        """
        nodes_with_shape = nodes.selectExpr(
            "*", "sort_array(array_union(labels, map_keys(props))) AS shape"
        )
        lookup_keys = (
            nodes_with_shape.select("shape")
            .distinct()
            .selectExpr("shape", "explode(shape) AS label")
        )
        entries = F.expr(
            "sort_array(collect_list(struct(pos, label, default_property))) AS entries"
        )
        entries_by_shape = (
            lookup_join(lookup_keys, self._catalog, "label")
            .groupBy("shape")
            .agg(entries)
        )
        return lookup_join(nodes_with_shape, stage(entries_by_shape), "shape", "left")
