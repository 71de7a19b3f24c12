"""Column rules of the grid domain: classes, scores, bands, tariffs and limits.

Each function maps input columns to one output column with Spark's own
expressions, so the rules stay inside whole-stage code generation.  Ladders are
tried from the top and the first match wins; a null input falls to the last
branch unless a rule says otherwise.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_RULES, Rules
from gridlens.functions.numeric import rnd


def ladder(value: Column, bands: Iterable, default) -> Column:
    """First label whose lower bound ``value`` reaches, highest bound first."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def lookup(key: Column, table: Mapping, default) -> Column:
    """Value of ``key`` in a literal table, ``default`` when absent or null."""
    expr = None
    for k, v in table.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(default))


# ---------------------------------------------------------------- grid events

def is_weather_event(rain: Column, wind: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Rain or wind above the limits; three-valued, so null OR false is null."""
    return (rain > F.lit(rules.weather_rain_mm)) | (wind > F.lit(rules.weather_wind_kmh))


def regulatory_class(event_type: Column, weather: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Regulatory class of an event, ignoring the sender's own class."""
    return (F.when(event_type == rules.planned_switching, "PLANEJADA")
            .when(event_type == rules.emergency_switching, "EMERGENCIAL")
            .when(event_type.isin(rules.equipment_failure, rules.outage_start),
                  F.when(weather, "CASO_FORTUITO").otherwise("NAO_PLANEJADA"))
            .otherwise("INFORMATIVO"))


def criticality_score(severity: Column, customers: Column, est_minutes: Column, age_years: Column,
                      rules: Rules = DEFAULT_RULES) -> Column:
    """Severity points plus capped customer, duration and age terms.

    ``least`` skips nulls, so a null term earns its cap.
    """
    points = lookup(severity, rules.severity_points, rules.severity_points_default)
    cust = F.least(F.lit(rules.customers_cap),
                   rnd(customers / rules.customers_scale * rules.customers_cap, 1))
    dur = F.least(F.lit(rules.duration_cap),
                  rnd(est_minutes / rules.duration_scale_min * rules.duration_cap, 1))
    age = F.least(F.lit(rules.age_cap), rnd(age_years / rules.age_scale_years * rules.age_cap, 1))
    return rnd(points + cust + dur + age, 1)


def criticality_band(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ladder(score, rules.criticality_bands, rules.criticality_band_default)


def area_type(feeder_id: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """URBANA, SUBURBANA or RURAL from the feeder id's suffix."""
    urban = None
    for s in rules.urban_suffixes:
        c = feeder_id.endswith(s)
        urban = c if urban is None else urban | c
    suburban = None
    for s in rules.suburban_suffixes:
        c = feeder_id.endswith(s)
        suburban = c if suburban is None else suburban | c
    return F.when(urban, "URBANA").when(suburban, "SUBURBANA").otherwise("RURAL")


def traffic_light(pct: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """VERMELHO at or above 100 % of the limit, AMARELO at or above 80 %, else VERDE."""
    return (F.when(pct >= rules.red_pct, "VERMELHO")
            .when(pct >= rules.yellow_pct, "AMARELO")
            .otherwise("VERDE"))


# ------------------------------------------------------------ meter readings

def nominal_voltage(meter_type: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return lookup(meter_type, rules.nominal_voltage, rules.nominal_voltage_default).cast("double")


def voltage_class(v: Column, nominal: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """ADEQUADA within +-5 %, PRECARIA within +-10 %, else CRITICA (null included)."""
    a_lo, a_hi = rules.adequate_band
    p_lo, p_hi = rules.precarious_band
    return (F.when((v >= nominal * a_lo) & (v <= nominal * a_hi), "ADEQUADA")
            .when(((v >= nominal * p_lo) & (v < nominal * a_lo))
                  | ((v > nominal * a_hi) & (v <= nominal * p_hi)), "PRECARIA")
            .otherwise("CRITICA"))


def voltage_in_range(v: Column, nominal: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True within the adequate band; the head-end's critical flag is its negation."""
    a_lo, a_hi = rules.adequate_band
    return (v >= nominal * a_lo) & (v <= nominal * a_hi)


def voltage_deviation_pct(v: Column, nominal: Column) -> Column:
    return rnd(F.abs(v - nominal) / nominal * 100, 2)


def power_factor_class(pf: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ladder(pf, rules.power_factor_bands, rules.power_factor_default)


def anomaly_score(z: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """100 at or above the z cap, else the z share of the cap as a percentage."""
    return (F.when(z >= rules.anomaly_z_cap, F.lit(100.0))
            .otherwise(rnd(z / rules.anomaly_z_cap * 100, 1)))


def anomaly_band(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ladder(score, rules.anomaly_bands, rules.anomaly_band_default)


def fraud_score(adjusted_delta: Column, peer_mean: Column, negative_delta: Column,
                head_end_flag: Column, anomaly: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Integer sum of points; a null or false signal adds nothing."""
    def pts(cond, p):
        return F.when(cond, F.lit(p)).otherwise(F.lit(0))
    return (pts(adjusted_delta < peer_mean * rules.fraud_low_consumption_ratio,
                rules.fraud_points_low_consumption)
            + pts(negative_delta, rules.fraud_points_negative_delta)
            + pts(head_end_flag, rules.fraud_points_head_end_flag)
            + pts(anomaly >= rules.fraud_high_anomaly_score, rules.fraud_points_high_anomaly)
            ).cast("int")


def fraud_level(score: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ladder(score, rules.fraud_levels, rules.fraud_level_default)


def tariff(meter_type: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """R$/kWh of a meter type."""
    return lookup(meter_type, rules.tariffs, rules.tariff_default).cast("double")


def loss_risk(total: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return ladder(total, rules.loss_risk_levels, rules.loss_risk_default)


# ------------------------------------------------------------- asset health

def falling_score(value: Column, points: float, scale: float) -> Column:
    """``points`` less the share of ``scale`` reached, floored at 0; 0 for null."""
    return F.when(value.isNull(), F.lit(0.0)).otherwise(
        rnd(F.greatest(F.lit(0.0), F.lit(points) - value / F.lit(scale) * F.lit(points)), 1))


def rising_score(value: Column, points: float, scale: float) -> Column:
    """Share of ``scale`` reached times ``points``, capped at ``points``; 0 for null."""
    return F.when(value.isNull(), F.lit(0.0)).otherwise(
        rnd(F.least(F.lit(points), value / F.lit(scale) * F.lit(points)), 1))


def health_class(index: Column, rules: Rules = DEFAULT_RULES) -> tuple[Column, Column]:
    """(class, deadline in days) of a health index, lowest band first."""
    cls = None
    days = None
    for bound, label, deadline in rules.health_classes:
        cond = index <= F.lit(bound)
        cls = F.when(cond, label) if cls is None else cls.when(cond, label)
        days = F.when(cond, F.lit(deadline)) if days is None else days.when(cond, F.lit(deadline))
    default_label, default_days = rules.health_class_default
    return cls.otherwise(default_label), days.otherwise(F.lit(default_days)).cast("int")


def age_band(age: Column, rules: Rules = DEFAULT_RULES) -> Column:
    expr = None
    for bound, label in rules.age_bands:
        cond = age <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.age_band_default)
