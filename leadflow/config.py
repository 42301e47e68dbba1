"""Parameters of one campaign month, and the fixed catalogues the reports use."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field, replace


#: Identity documents typed in where the real one is unknown.
PLACEHOLDER_DOCS = ("0", "1", "9999999999")

# Plan codes that make up each reported plan group; any other plan (NULL,
# empty text, ' 5116', ...) belongs to the group "other".
PLAN_GROUPS: dict[str, tuple[str, ...]] = {
    "5116": ("5116", "5116_F"),
    "5143": ("5143", "5143_F"),
}
OTHER_PLAN_GROUP = "other"

# The 31 dashboard metrics: id and display name, in catalogue order.
METRIC_NAMES: dict[int, str] = {
    1: "Base Entregada",
    2: "Base Gestionada",
    3: "Base Contactada",
    4: "Contactos Efectivos",
    5: "Contactos No Efectivos",
    6: "No Contactos",
    7: "Ventas Hogares @ 5116",
    8: "Ventas Servicios @ 5116",
    9: "Ventas Hogares @ 5143",
    10: "Ventas Servicios @ 5143",
    11: "Ventas Hogares @ Otras Ptar",
    12: "Ventas Servicios @ Otras Ptar",
    13: "Venta",
    14: "No Venta",
    15: "No_Le_Parece_Atractiva_La_Oferta",
    16: "Precio",
    17: "Internet",
    18: "Tv",
    19: "Mala Experiencia Con Procesos De Claro",
    20: "Voz",
    21: "Cliente Pide No Volver A Llamar",
    22: "Ya Tiene Servicio En Misma Direccion A Nombre De Otra Persona",
    23: "Permanencia Activa Con Otro Operador",
    24: "No Apto Cartera",
    25: "Sin Cobertura",
    26: "No Acepta DTH",
    27: "Cliente Mintic",
    28: "Cliente Corporativo",
    29: "Mejores_Promociones",
    30: "Cliente Desconfia De Tramites Telefonicos",
    31: "Cliente Cancelo Antes De 90 Dias",
}

# No-sale reason tests (metrics 14-31) on the disposition label, compared with
# case and accents ignored. Each entry is (mode, texts): "any" needs one of the
# texts, "all" needs every one of them.
REASON_RULES: dict[int, tuple[str, tuple[str, ...]]] = {
    14: ("any", ("NO VENTA",)),
    15: ("any", ("NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA",)),
    16: ("any", ("NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRECIO",)),
    17: ("any", ("NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-INTERNET",
                 "NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-PRODUCTO")),
    18: ("any", ("NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-TV",)),
    19: ("any", ("MALA EXPERIENCIA",)),
    20: ("any", ("NO VENTA-NO LE PARECE ATRACTIVA LA OFERTA-VOZ",)),
    21: ("any", ("CLIENTE PIDE NO VOLVER A LLAMAR",)),
    22: ("any", ("YA TIENE SERVICIO",)),
    23: ("any", ("PERMANENCIA ACTIVA",)),
    24: ("any", ("CARTERA",)),
    25: ("any", ("SIN COBERTURA",)),
    26: ("any", ("DTH",)),
    27: ("all", ("MINTIC", "NO VENTA")),
    28: ("any", ("CORPORATIVO",)),
    29: ("any", ("MEJORES PROMOCIONES",)),
    30: ("any", ("DESCONFIA",)),
    31: ("any", ("90 DIAS", "90 DÍAS")),
}


@dataclass(frozen=True)
class DashboardRules:
    """What the 31-metric dashboard counts as a plan group or a no-sale reason, and what it calls its metrics.

    There are two plan groups, in the order of metrics 7 to 10, and a rule for each of metrics 14 to 31.
    """

    plan_groups: dict[str, tuple[str, ...]] = field(default_factory=lambda: PLAN_GROUPS)
    reasons: dict[int, tuple[str, tuple[str, ...]]] = field(default_factory=lambda: REASON_RULES)
    metric_names: dict[int, str] = field(default_factory=lambda: METRIC_NAMES)

    def __post_init__(self):
        if len(self.plan_groups) != 2 or OTHER_PLAN_GROUP in self.plan_groups:
            raise ValueError(f"the dashboard has two plan groups besides {OTHER_PLAN_GROUP!r}, not {list(self.plan_groups)}")
        for given, needed in ((self.reasons, REASON_RULES), (self.metric_names, METRIC_NAMES)):
            if given.keys() != needed.keys():
                raise ValueError(f"metrics {sorted(given.keys() ^ needed.keys())} are missing or unknown")

    def sales_metrics(self) -> dict[str, tuple[int, int]]:
        """The metrics that count households and services, by plan group."""
        return {group: (7 + 2 * i, 8 + 2 * i) for i, group in enumerate((*self.plan_groups, OTHER_PLAN_GROUP))}


@dataclass(frozen=True)
class CampaignConfig:
    """Everything that selects one month of one campaign.

    The sales range is closed (`start <= sale_ts <= end`); a sale with a time of
    day on the last day falls outside it, exactly as the reports have always
    counted. The dialer range is half-open (`start <= call_ts < end`).
    """

    period: str = "202607"
    lead_campaign: str = "XSELL_MOBILE_NO_HOME"
    call_campaign: str = "HOME"
    dialer_campaign: str = "OBHOME01"
    campaign_label: str = "XSELL_HOME"
    sales_start: dt.datetime = dt.datetime(2026, 7, 1)
    sales_end: dt.datetime = dt.datetime(2026, 7, 31)
    dialer_start: dt.datetime = dt.datetime(2026, 7, 1)
    dialer_end: dt.datetime = dt.datetime(2026, 8, 1)
    phone_length: int = 10
    effective_type: str = "CONTACTOS EFECTIVOS"
    min_duration_s: int = 180
    untyped_label: str = "Sin Tipificacion"
    rules: DashboardRules = field(default_factory=DashboardRules, hash=False)

    def for_period(self, period: str) -> "CampaignConfig":
        """The same campaign for another `yyyyMM` month, ranges moved with it."""
        year, month = int(period[:4]), int(period[4:6])
        last_day = calendar.monthrange(year, month)[1]
        first = dt.datetime(year, month, 1)
        following = dt.datetime(year + month // 12, month % 12 + 1, 1)
        return replace(
            self,
            period=period,
            sales_start=first,
            sales_end=dt.datetime(year, month, last_day),
            dialer_start=first,
            dialer_end=following,
        )


DEFAULT_CONFIG = CampaignConfig()


@dataclass(frozen=True)
class CampaignRules:
    """How one lead campaign groups its plans and no-sale reasons, written like `PLAN_GROUPS` and `REASON_RULES`."""

    lead_campaign: str
    plan_groups: dict[str, tuple[str, ...]]
    reasons: dict[str, tuple[str, tuple[str, ...]]]


PORTFOLIO = (
    CampaignRules("XSELL_MOBILE_NO_HOME",
                  {"A": ("5116", "5116_F"), "B": ("5143", "5143_F", "900")},
                  {"PRICE": ("any", ("PRECIO",)), "RIVAL": ("any", ("OTRO OPERADOR", "MEJORES PROMOCIONES"))}),
    CampaignRules("XSELL_PREPAID_HOME", {"C": ("5120", "5201")}, {"MINTIC": ("all", ("MINTIC", "NO VENTA"))}),
)

# Keys of the dashboard document for metrics 1-14, and of its nested
# "no-sale breakdown" for the reasons the page shows (20, 22, 25, 26, 30 and
# 31 are not shown there).
PAYLOAD_KEYS: dict[int, str] = {
    1: "baseEntregada",
    2: "baseGestionada",
    3: "baseContactada",
    4: "contactosEfectivos",
    5: "contactosNoEfectivos",
    6: "noContactos",
    7: "ventasHogares5116",
    8: "ventasServicios5116",
    9: "ventasHogares5143",
    10: "ventasServicios5143",
    11: "ventasHogaresOtrasPtar",
    12: "ventasServiciosOtrasPtar",
    13: "venta",
    14: "noVenta",
}
BREAKDOWN_KEYS: dict[int, str] = {
    15: "No atractiva la oferta",
    16: "Precio",
    17: "Internet",
    18: "TV",
    19: "Mala experiencia",
    21: "Pide no volver a llamar",
    23: "Perm. con otro operador",
    24: "No Apto Cartera",
    27: "Cliente Mintic",
    28: "Cliente Corporativo",
    29: "Mejores Promociones",
}
