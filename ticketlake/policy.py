"""Business rules of the incident chain, gathered in one frozen object.

The defaults give the service desk's rules; every operator takes a policy so
that another desk can change tokens, thresholds or the calendar without code
changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The nineteen columns of an incident extract, in export order.  Every one is a
# nullable string in the landing area; later extracts may add ``urgency``.
SOURCE_COLUMNS = (
    "incident_id",
    "priority",
    "product",
    "category",
    "subcategory",
    "team",
    "config_item",
    "opened_at",
    "resolved_at",
    "closed_at",
    "duration_s",
    "close_code",
    "summary",
    "solution",
    "opened_by",
    "parent_id",
    "status",
    "kpi_token",
    "breach_token",
)

# Columns that later extracts add to the nineteen above.
ADDED_COLUMNS = ("urgency",)

# Header names used by the original Portuguese export, in the same order as
# SOURCE_COLUMNS; ``rename_source_columns`` maps them to ours.
PORTUGUESE_HEADERS = (
    "Número",
    "Prioridade",
    "Produto",
    "Categoria",
    "Subcategoria",
    "Grupo designado",
    "Item de configuração",
    "Aberto",
    "Resolvido",
    "Encerrado",
    "Duração",
    "Código de fechamento",
    "Descrição resumida",
    "Solução",
    "Aberto por",
    "Incidente Pai",
    "Status",
    "Entrou para KPI?",
    "KPI Violado?",
)

# Resolution target in seconds per priority rank, used when no SLA table is
# given: ranks 1 and 2 have four hours, 3 twelve hours, 4 one day, 5 four days.
DEFAULT_SLA_SECONDS = {1: 14_400, 2: 14_400, 3: 43_200, 4: 86_400, 5: 345_600}


@dataclass(frozen=True)
class IncidentPolicy:
    """Tokens, thresholds and calendar of the incident rules."""

    # Priority ranks whose incidents count towards the KPI.
    kpi_ranks: tuple[int, ...] = (1, 2, 3)
    # Status of incidents closed with no intervention; they never count.
    no_action_status: str = "Sem Intervenção"
    # Token the source uses for "yes" in its KPI and breach columns.
    true_token: str = "SIM"
    # Token the source uses for "no".
    false_token: str = "NAO"
    # Label given to a missing product or category.
    unclassified_label: str = "NAO_CLASSIFICADO"
    # ``opened_by`` value of tickets opened by the monitoring tool.
    monitoring_channel: str = "Monitoramento"
    # A KPI incident lasting more than this many SLAs is a duration outlier.
    outlier_factor: int = 10
    # Allowed gap, in seconds, between stated and implied duration.
    duration_tolerance_s: int = 60
    # First and last day of the daily calendar, both included.
    calendar_start: dt.date = dt.date(2023, 1, 2)
    calendar_end: dt.date = dt.date(2025, 12, 31)
    # Lags, trailing-mean widths and forecast horizons of the daily series.
    lags: tuple[int, ...] = (1, 7, 14)
    mean_widths: tuple[int, ...] = (7, 14)
    horizons: tuple[int, ...] = (1, 7)
    # SLA per rank when no SLA table is supplied.
    sla_seconds: dict = field(default_factory=lambda: dict(DEFAULT_SLA_SECONDS))
    # Raise on malformed values instead of turning them into NULL.
    strict: bool = False

    def __post_init__(self):
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")


DEFAULT_POLICY = IncidentPolicy()
