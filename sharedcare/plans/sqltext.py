"""Building blocks for the DuckDB statements that state what each job returns.

The jobs run on Spark; these SQL texts are independent statements of the same
results over the same parquet tables (registered as views under their table
names), used by the tests to check the Spark plans.
"""

from __future__ import annotations

TRIMMED = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def sql_trim(x: str) -> str:
    return TRIMMED.format(x=x)


def sql_double(x: str) -> str:
    t = sql_trim(x)
    return (
        f"(CASE WHEN regexp_matches({t}, {NUMBER}) AND isfinite(try_cast({t} AS DOUBLE)) "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


def sql_int(x: str) -> str:
    return f"try_cast(trunc({sql_double(x)}) AS INTEGER)"


def sql_cost_per_patient(amount: str, benes: str) -> str:
    a, b = sql_int(amount), sql_int(benes)
    return f"(CASE WHEN {b} <> 0 THEN try_cast(trunc(CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) * CAST(0.2 AS DOUBLE)) AS INTEGER) END)"


def sql_clean_search(x: str) -> str:
    return sql_trim(f"regexp_replace({sql_trim(x)}, '(?s)^`(.*)`$', '\\1')")


def graph_ctes(year: int = 2017, individuals_only: bool = False) -> str:
    """CTEs ``pairs``, ``roles``, ``elig``, ``qual``, ``nodes``, ``nodes_t``, ``vertices``, ``edges`` (closed)."""
    rule = (
        "coalesce(u.nppes_entity_code = 'I', false) AND (r.sends OR r.receives)"
        if individuals_only
        else "(coalesce(u.nppes_entity_code = 'I', false) AND r.sends) OR r.receives"
    )
    node_cols = f"""'Doctor' AS label, e.npi AS npi, e.provider_type AS specialty,
        e.nppes_provider_last_org_name AS last_name, e.nppes_provider_first_name AS first_name,
        {sql_cost_per_patient('e.total_medicare_allowed_amt', 'e.total_unique_benes')} AS cost_per_patient,
        q.quality_score AS quality_score, left(e.nppes_provider_zip, 5) AS zip_code"""
    return f"""pairs AS (SELECT * FROM provider_pairs WHERE pair_year = {year}),
roles AS (
  SELECT npi, bool_or(s) AS sends, bool_or(rv) AS receives FROM (
    SELECT from_npi AS npi, true AS s, false AS rv FROM pairs
    UNION ALL SELECT to_npi AS npi, false AS s, true AS rv FROM pairs) t
  WHERE npi IS NOT NULL GROUP BY npi),
elig AS (
  SELECT u.*, r.sends AS sends, r.receives AS receives
  FROM provider_utilization u JOIN roles r ON u.npi = r.npi
  WHERE {rule}),
qual AS (SELECT DISTINCT npi, {sql_int('final_mips_score')} AS quality_score FROM quality_scores),
nodes AS (SELECT DISTINCT {node_cols} FROM elig e LEFT JOIN qual q ON e.npi = q.npi),
nodes_t AS (SELECT DISTINCT {node_cols},
        {sql_int('e.total_unique_benes')} AS total_unique_benes,
        {sql_double('e.total_medicare_allowed_amt')} AS total_medicare_allowed_amt
    FROM elig e LEFT JOIN qual q ON e.npi = q.npi),
vertices AS (
  SELECT label, npi, specialty, last_name, first_name, cost_per_patient, quality_score, zip_code,
         total_unique_benes, total_medicare_allowed_amt FROM (
    SELECT *, row_number() OVER (PARTITION BY npi ORDER BY quality_score DESC NULLS LAST,
        specialty ASC NULLS LAST, last_name ASC NULLS LAST, first_name ASC NULLS LAST,
        zip_code ASC NULLS LAST, cost_per_patient ASC NULLS LAST, total_unique_benes ASC NULLS LAST,
        total_medicare_allowed_amt ASC NULLS LAST) AS rn
    FROM nodes_t) t WHERE rn = 1),
edges AS (
  SELECT DISTINCT 'REFERRED_TO' AS rel_type, from_npi AS src, to_npi AS dst,
         {sql_int('patient_count')} AS patient_count, {sql_int('average_day_wait')} AS average_day_wait
  FROM pairs
  WHERE from_npi IN (SELECT npi FROM elig) AND to_npi IN (SELECT npi FROM elig))"""


def with_graph(body: str, year: int = 2017) -> str:
    return f"WITH {graph_ctes(year)}\n{body}"


def pagerank_ctes(
    vertices: str, links: str, by: tuple[str, ...] = (), weighted: bool = False, name: str = "pr", rounds: int = 10
) -> str:
    """CTEs ``{name}_sh`` and ``{name}0`` .. ``{name}{rounds}`` computing unnormalised damped PageRank.

    ``vertices`` is a relation with ``(by, npi)``, ``links`` one with
    ``(by, src, dst)`` (plus ``w`` when weighted), one row per link.
    """
    g = ", ".join(by)
    gsel = f"{g}, " if by else ""
    on_g = "".join(f" AND a.{c} = b.{c}" for c in by)
    if weighted:
        sh = f"""{name}_sh AS (SELECT {", ".join("a." + c for c in by) + ", " if by else ""}a.src, a.dst, CAST(a.w AS DOUBLE) / CAST(b.t AS DOUBLE) AS share
  FROM {links} a JOIN (SELECT {gsel}src, sum(w) AS t FROM {links} GROUP BY {gsel}src) b ON a.src = b.src{on_g})"""
    else:
        sh = f"""{name}_sh AS (SELECT {", ".join("a." + c for c in by) + ", " if by else ""}a.src, a.dst, 1.0 / CAST(b.d AS DOUBLE) AS share
  FROM {links} a JOIN (SELECT {gsel}src, count(*) AS d FROM {links} GROUP BY {gsel}src) b ON a.src = b.src{on_g})"""
    parts = [sh, f"{name}0 AS (SELECT {gsel}npi, CAST(0.3 AS DOUBLE) AS score FROM {vertices})"]
    vg = ", ".join(f"v.{c}" for c in by)
    vgsel = f"{vg}, " if by else ""
    ig = "".join(f" AND v.{c} = i.{c}" for c in by)
    for i in range(1, rounds + 1):
        rg = ", ".join(f"r.{c}" for c in by)
        rgsel = f"{rg}, " if by else ""
        jg = "".join(f" AND r.{c} = s.{c}" for c in by)
        parts.append(
            f"""{name}{i} AS (SELECT {vgsel}v.npi, CAST(0.3 AS DOUBLE) + CAST(0.7 AS DOUBLE) * coalesce(i.s, 0) AS score
  FROM {name}{i - 1} v LEFT JOIN (SELECT {rgsel}s.dst, sum(r.score * s.share) AS s
     FROM {name}{i - 1} r JOIN {name}_sh s ON r.npi = s.src{jg} GROUP BY {rgsel}s.dst) i ON v.npi = i.dst{ig})"""
        )
    return ",\n".join(parts)
