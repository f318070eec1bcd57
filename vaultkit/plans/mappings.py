"""Declarative source-to-target mappings that build hubs, links and satellites.

A vault is described by three lists, the same shape a warehouse team keeps in
its metadata:

* ``Target(name, enabled)``: the objects to build; the suffix says the kind
  (``_h`` hub, ``_l`` link, ``_s`` satellite);
* ``TableMapping(source, target, source_filter)``: which staged sources feed a
  target, each with an optional row filter (a Spark SQL condition);
* ``ColumnMapping(source, target, column, expression)``: each target column,
  in order, as a Spark SQL expression over the staged source.

Column order follows the vault conventions: hubs ``key, id, load_dts,
rec_src``; links ``link_key, *hub_keys, load_dts, rec_src`` (the link key is
rebuilt from the hub keys); satellites ``key, load_dts, effective_ts,
*attributes, rec_src``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.operators import vault
from vaultkit.plans.model import FIELDS, HUBS, LINKS, PPSL_KEY, REC_SRC, SATELLITES


@dataclass(frozen=True)
class Target:
    name: str
    enabled: bool = True


@dataclass(frozen=True)
class TableMapping:
    source: str
    target: str
    source_filter: str | None = None


@dataclass(frozen=True)
class ColumnMapping:
    source: str
    target: str
    column: str
    expression: str


def kind_of(target: str) -> str:
    for suffix, kind in (("_h", "hub"), ("_l", "link"), ("_s", "satellite")):
        if target.endswith(suffix):
            return kind
    raise ValueError(f"cannot tell the kind of {target!r} from its name")


def _staged_for(target: str, mapping: TableMapping, columns, staged: dict) -> DataFrame:
    df = staged[mapping.source]
    if mapping.source_filter:
        df = df.where(mapping.source_filter)
    cols = [c for c in columns if c.source == mapping.source and c.target == target]
    return df.select(*[F.expr(c.expression).alias(c.column) for c in cols])


def _literal_text(expression: str) -> str:
    """The value of a quoted SQL string literal such as ``'sales'``."""
    text = expression.strip()
    if len(text) < 2 or text[0] != "'" or text[-1] != "'":
        raise ValueError(f"record source must be a string literal, got {expression!r}")
    return text[1:-1].replace("''", "'")


def build_vault(targets, table_mappings, column_mappings, staged: dict) -> dict[str, DataFrame]:
    """Build every enabled target from the staged sources (``name -> DataFrame``)."""
    out = {}
    for target in targets:
        if not target.enabled:
            continue
        sources = [m for m in table_mappings if m.target == target.name]
        if not sources:
            continue
        frames = [_staged_for(target.name, m, column_mappings, staged) for m in sources]
        names = frames[0].columns
        rec_src = [c.expression for c in column_mappings if c.target == target.name and c.column == "rec_src"]
        rec_src_value = _literal_text(rec_src[0]) if rec_src else REC_SRC
        kind = kind_of(target.name)
        if kind == "hub":
            out[target.name] = vault.hub(frames, names[0], names[1], rec_src=rec_src_value)
        elif kind == "link":
            parts = [c for c in names[1:] if c not in ("load_dts", "rec_src")]
            out[target.name] = vault.link(frames, names[0], parts, rec_src=rec_src_value)
        else:
            attrs = [c for c in names[1:] if c not in ("load_dts", "effective_ts", "rec_src")]
            out[target.name] = vault.satellite(frames, names[0], attrs, rec_src=rec_src_value)
    return out


def _shop_spec():
    """The shop's vault as mapping rows, derived from the model's field lists."""
    targets, tables, columns = [], [], []
    staged_columns = {feed: {f.column for f in fields} for feed, fields in FIELDS.items()}

    def add(target, source, cols):
        tables.append(TableMapping(source, target))
        for name, expr in cols:
            columns.append(ColumnMapping(source, target, name, expr))

    for name, (feeds, key, id_col) in HUBS.items():
        targets.append(Target(name))
        for feed in feeds:
            add(name, feed, [(key, key), (id_col, key), ("load_dts", "load_dts"), ("rec_src", f"'{REC_SRC}'")])
    for name, (feed, parts) in LINKS.items():
        targets.append(Target(name))
        link_key = " || '|' || ".join(parts)
        add(name, feed, [(f"{name}_key", link_key), *[(p, p) for p in parts], ("load_dts", "load_dts"),
                         ("rec_src", f"'{REC_SRC}'")])
    for name, (feed, key, attrs) in SATELLITES.items():
        targets.append(Target(name))
        key_expr = "product_key || '|' || product_subcategory_key" if key == PPSL_KEY else key
        assert key == PPSL_KEY or key in staged_columns[feed]
        add(name, feed, [(key, key_expr), ("load_dts", "load_dts"), ("effective_ts", "effective_ts"),
                         *[(a, a) for a in attrs], ("rec_src", f"'{REC_SRC}'")])
    return targets, tables, columns


SHOP_TARGETS, SHOP_TABLE_MAPPINGS, SHOP_COLUMN_MAPPINGS = _shop_spec()
