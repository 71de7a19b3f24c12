"""Business rules of the grid analytics: thresholds, weights, tariffs and limits.

Every number the scores, classes and KPIs depend on lives here, in one frozen
object, so that a utility can change a rule in one place and every table that
uses it follows.  The defaults are the distributor's current rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


def _frozen(d: dict) -> Mapping:
    return MappingProxyType(dict(d))


@dataclass(frozen=True)
class Rules:
    # Event types and severities as they appear on the wire.
    outage_start: str = "INTERRUPCAO_INICIO"
    outage_end: str = "INTERRUPCAO_FIM"
    equipment_failure: str = "FALHA_EQUIPAMENTO"
    planned_switching: str = "MANOBRA_PLANEJADA"
    emergency_switching: str = "MANOBRA_EMERGENCIAL"
    alarm_severities: tuple = ("CRITICO", "ALTO")

    # Outage pairing: an end closes a start on the same feeder within this many seconds.
    pairing_tolerance_s: int = 21600

    # Weather flag: rain above this many mm or wind above this many km/h.
    weather_rain_mm: float = 5.0
    weather_wind_kmh: float = 60.0

    # Criticality score: severity points, then capped linear terms.
    severity_points: Mapping = field(default_factory=lambda: _frozen(
        {"CRITICO": 40, "ALTO": 30, "MEDIO": 15}))
    severity_points_default: int = 5
    customers_scale: float = 10000.0
    customers_cap: float = 30.0
    duration_scale_min: float = 240.0
    duration_cap: float = 20.0
    age_scale_years: float = 40.0
    age_cap: float = 10.0
    # Criticality bands, highest first: (lower bound, label).
    criticality_bands: tuple = ((70, "CRITICO"), (40, "ALTO"), (20, "MEDIO"))
    criticality_band_default: str = "BAIXO"

    # Substation age is measured as of this year; the clock is never read.
    as_of_year: int = 2026

    # Nominal voltage by meter type, and the regulatory voltage bands.
    nominal_voltage: Mapping = field(default_factory=lambda: _frozen(
        {"INDUSTRIAL": 380.0, "RURAL": 127.0}))
    nominal_voltage_default: float = 220.0
    adequate_band: tuple = (0.95, 1.05)
    precarious_band: tuple = (0.90, 1.10)

    # Power factor classes, highest first.
    power_factor_bands: tuple = ((0.95, "EXCELENTE"), (0.92, "BOM"), (0.85, "REGULAR"))
    power_factor_default: str = "RUIM"

    # What a reading's energy is: "total", a running total whose differences are consumption,
    # or "interval", the consumption of the interval itself.
    register: str = "total"

    # Minutes of supply that one meter reading reports on.
    reading_interval_min: int = 15

    # Missing intervals in a row that are estimated from their neighbours, and the score at which a
    # meter's lower level counts as lasting (one meter in a hundred reaches it by chance).
    most_estimated_intervals: int = 96
    lasting_drop_score: float = 1.52

    # Consumption anomaly: a z-score at or above this saturates the score at 100.
    anomaly_z_cap: float = 3.0
    anomaly_bands: tuple = ((80, "ALTA"), (50, "MEDIA"), (20, "BAIXA"))
    anomaly_band_default: str = "NORMAL"

    # Fraud score points and thresholds.
    fraud_low_consumption_ratio: float = 0.3
    fraud_points_low_consumption: int = 40
    fraud_points_negative_delta: int = 30
    fraud_points_head_end_flag: int = 20
    fraud_points_high_anomaly: int = 10
    fraud_high_anomaly_score: float = 80.0
    fraud_suspect_score: int = 50
    fraud_levels: tuple = ((70, "ALTO"), (50, "MEDIO"), (20, "BAIXO"))
    fraud_level_default: str = "NORMAL"

    # Regulated outages: which event types and classes count toward DEC, FEC and ENF.
    regulated_types: tuple = ("INTERRUPCAO_INICIO", "FALHA_EQUIPAMENTO")
    regulated_classes: tuple = ("NAO_PLANEJADA", "CASO_FORTUITO", "EMERGENCIAL")

    # Continuity: denominator when a feeder has no metered customers on record.
    default_customer_base: int = 1000
    # Area type by feeder suffix, and monthly DEC hours / FEC count limits per area.
    urban_suffixes: tuple = ("AL01", "AL02", "AL03")
    suburban_suffixes: tuple = ("AL04", "AL05")
    dec_limits: Mapping = field(default_factory=lambda: _frozen(
        {"URBANA": 8.0, "SUBURBANA": 12.0, "RURAL": 16.0}))
    fec_limits: Mapping = field(default_factory=lambda: _frozen(
        {"URBANA": 6.0, "SUBURBANA": 9.0, "RURAL": 10.0}))
    # Days between the end of a month and the publication of its indices.
    publication_delay_days: int = 0
    # Traffic light on percent of limit used.
    red_pct: float = 100.0
    yellow_pct: float = 80.0

    # Failure-type events for asset health.
    failure_types: tuple = ("FALHA_EQUIPAMENTO", "INTERRUPCAO_INICIO", "RELIGAMENTO_AUTOMATICO",
                            "ALARME_SOBRECARGA", "ALARME_TEMPERATURA")
    # Health components: (points, scale) for frequency, repair time, critical events,
    # MTBF and customer impact.
    health_frequency: tuple = (30.0, 50.0)
    health_mttr: tuple = (25.0, 240.0)
    health_critical: tuple = (20.0, 20.0)
    health_mtbf: tuple = (15.0, 24.0)
    health_impact: tuple = (10.0, 50000.0)
    # Health classes, lowest first: (upper bound, class, deadline in days).
    health_classes: tuple = ((30.0, "CRITICO", 7), (60.0, "ATENCAO", 30))
    health_class_default: tuple = ("NORMAL", 90)
    health_actions: Mapping = field(default_factory=lambda: _frozen({
        "CRITICO": "Substituir ou reparar os equipamentos do alimentador com urgencia",
        "ATENCAO": "Programar manutencao preventiva do alimentador",
        "NORMAL": "Manter o monitoramento de rotina",
    }))

    # Commercial losses: tariffs in R$/kWh by meter type, fraud factors, ENF inputs.
    tariffs: Mapping = field(default_factory=lambda: _frozen({
        "RESIDENCIAL": 0.75, "COMERCIAL": 0.65, "INDUSTRIAL": 0.45,
        "RURAL": 0.55, "PODER_PUBLICO": 0.60}))
    tariff_default: float = 0.65
    # Type whose tariff is the average over all meters, in tables of tariffs.
    average_tariff_type: str = "MEDIA"
    diverted_energy_factor: float = 1.5
    lost_revenue_factor: float = 0.5
    enf_kw_per_customer: float = 0.5
    enf_tariff: float = 0.65
    loss_risk_levels: tuple = ((50000.0, "CRITICO"), (10000.0, "ALTO"), (1000.0, "MEDIO"))
    loss_risk_default: str = "BAIXO"

    # Age bands of substations for the health report.
    age_bands: tuple = ((15, "0-15 anos"), (30, "16-30 anos"))
    age_band_default: str = "31+ anos"

    # Alarm messages derived from severe events.
    alarm_description: str = "Evento de rede com severidade elevada"
    alarm_action: str = "Despachar equipe de campo para inspecao"
    alarm_unit: str = "A"
    alarm_limit: float = 0.0

    # Bills and individual continuity follow the calendar of this time zone.
    local_zone: str = "America/Sao_Paulo"

    # Version tags written on curated and gold tables.
    silver_version: str = "1.0.0"
    gold_version: str = "1.0.0"

    # Alarms of a substation less than this apart belong to one burst.
    burst_gap_min: int = 30

    # Stream ingestion: largest number of messages in one micro-batch.
    max_events_per_batch: int = 5000
    max_readings_per_batch: int = 10000
    # How long the topics keep messages, and how far deliveries may trail the latest one in a stream.
    topic_retention_days: int = 7
    max_delivery_skew: str = "10 minutes"


DEFAULT_RULES = Rules()
