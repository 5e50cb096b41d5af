"""The five marketplace profiles as values over one pipeline.

A profile names its ledger, how raw ledger lines become the settlement table, how that table is
reconciled with the ERP order table, which settlement column holds the order key and which
settlement amount the ERP total is compared with. Adding a marketplace is adding a profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame

from tally.operators import ledgers, reconcile
from tally.types import MONEY


@dataclass(frozen=True)
class Profile:
    name: str
    ledger: str
    prepare: Callable[[DataFrame], DataFrame]
    reconcile: Callable[..., DataFrame]
    settlement_key: str
    settlement_amount: Callable[[Callable[[str], Column]], Column]  # of a column accessor
    erp_channels: tuple[str, ...] | None  # None: every channel takes part


PROFILES: dict[str, Profile] = {
    "b2w": Profile(
        "b2w", "b2w_ledger", ledgers.pivot_b2w, reconcile.reconcile_b2w, "entrega",
        lambda s: s("venda_marketplace"),
        reconcile.SPECS["b2w"].channels,
    ),
    "carrefour": Profile(
        "carrefour", "carrefour_ledger", ledgers.pivot_carrefour, reconcile.reconcile_carrefour,
        "cod_pedido",
        lambda s: (s("valor_do_pedido") + s("valor_do_envio_do_pedido")).cast(MONEY),
        ("CARREFOUR",),
    ),
    "colombo": Profile(
        "colombo", "colombo_ledger", ledgers.pivot_colombo, reconcile.reconcile_colombo,
        "numero_entrega", lambda s: s("total"), ("COLOMBO",),
    ),
    "viavarejo": Profile(
        "viavarejo", "viavarejo_ledger", ledgers.net_viavarejo, reconcile.reconcile_viavarejo,
        "numero_pedido", lambda s: s("valor_transacao"), None,
    ),
    "zoom": Profile(
        "zoom", "zoom_ledger", ledgers.zoom_lines, reconcile.reconcile_zoom, "numero_pedido",
        lambda s: s("valor_ciclo"), ("ZOOM",),
    ),
}


def profile(name: str) -> Profile:
    """Look a profile up by name, case-insensitively, failing clearly on an unknown one."""
    key = (name or "").strip().lower()
    if key not in PROFILES:
        raise ValueError(f"unknown marketplace {name!r}; expected one of {sorted(PROFILES)}")
    return PROFILES[key]
