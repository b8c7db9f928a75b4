"""Reference SQL for DuckDB, written independently of the Spark code, used by the tests.

Each statement runs in DuckDB over the landing tables registered as views
under their own names (``order_landing``, ``dispatch_landing``,
``landing_files``, ``customer_landing``, ``sales_ledger`` ...).  The loaded
order and dispatch tables are restated from the load rules: a file is the
path cut after its ``<entity>_YYYYMMDD.csv`` segment; per date the first good
file in path order loads (good: real date, rows, every non-NULL cell fits).

Percentages are rounded half-up on scaled integers, ``(2 n 10^s + d) // 2d``,
since DuckDB rounds doubles differently from Spark's decimal rounding.
"""

from __future__ import annotations

from mixline.sources.schemas import DISPATCHES, ORDERS, LandingSpec

TS_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
DUCK_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}


def _duck_value(name: str, spark_type: str) -> str:
    if spark_type == "string":
        return f'"{name}"'
    if spark_type == "timestamp_ntz":
        return f"""CASE WHEN regexp_full_match("{name}", '{TS_PATTERN}') THEN TRY_CAST("{name}" AS TIMESTAMP) END"""
    duck = DUCK_TYPES.get(spark_type, spark_type.upper())
    return f'TRY_CAST("{name}" AS {duck})'


def _file_parts(entity: str, path: str) -> tuple[str, str]:
    pattern = rf"^(.*?(?:^|/){entity}_(\d{{8}})\.csv)(?:/|$)"
    key = f"coalesce(nullif(regexp_extract({path}, '{pattern}', 1), ''), {path})"
    day = f"CAST(try_strptime(nullif(regexp_extract({path}, '{pattern}', 2), ''), '%Y%m%d') AS DATE)"
    return key, day


def loaded_rows_sql(spec: LandingSpec, landing: str) -> str:
    """The rows a load of ``landing`` into an empty table keeps, typed, as one SELECT."""
    key, day = _file_parts(spec.entity, "source_file")
    lkey, _ = _file_parts(spec.entity, "path")
    bad = " OR ".join(
        f'("{n}" IS NOT NULL AND {_duck_value(n, t)} IS NULL)' for n, t in spec.columns if t != "string"
    )
    typed = ", ".join(f'{_duck_value(n, t)} AS "{n}"' for n, t in spec.columns)
    return f"""
    SELECT {typed}, r.file_date, r.source_file AS source_file_path
    FROM (SELECT *, {key} AS file_path, {day} AS file_date FROM {landing}) r
    JOIN (
        SELECT file_date, min(file_path) AS file_path
        FROM (
            SELECT file_path, {_file_parts(spec.entity, 'file_path')[1]} AS file_date,
                   sum(n) AS n, sum(b) AS b
            FROM (
                SELECT {key} AS file_path, count(*) AS n, count_if({bad}) AS b FROM {landing} GROUP BY 1
                UNION ALL
                SELECT {lkey}, 0, 0 FROM landing_files WHERE entity = '{spec.entity}'
            ) GROUP BY 1
        ) WHERE file_date IS NOT NULL AND n > 0 AND b = 0
        GROUP BY file_date
    ) w USING (file_path)
    """


LOADED_DISPATCHES = loaded_rows_sql(DISPATCHES, "dispatch_landing")
LOADED_ORDERS = loaded_rows_sql(ORDERS, "order_landing")


def half_up(num: str, den: str, scale: int) -> str:
    """``num / den`` rounded half-up to ``scale`` places for ``num >= 0``, ``den > 0`` (exact integers)."""
    f = 10 ** scale
    return f"(CAST((2 * ({num}) * {f} + ({den})) // (2 * ({den})) AS DOUBLE) / {f})"


ORDER_OTIF_SQL = f"""
WITH t AS ({LOADED_DISPATCHES}),
g AS (
    SELECT order_code, CAST(order_date AS DATE) AS order_date, cust_code, de_obr, plant_name, file_date,
           sum(order_qty) AS order_qty, sum(delv_qty) AS delv_qty, count(*) AS total_despachos,
           count_if(delv_qty >= order_qty) AS despachos_completos,
           min(start_time) AS planned_delivery_time, max(on_job_time) AS actual_delivery_time
    FROM t WHERE order_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
),
f AS (
    SELECT *,
        date_diff('second', planned_delivery_time, actual_delivery_time) / 60.0 AS delivery_delay_minutes,
        CASE WHEN order_qty > 0 THEN
            {half_up('CAST(delv_qty * 100 AS HUGEINT) * 100', 'CAST(order_qty * 100 AS HUGEINT)', 2)} END
            AS qty_fill_rate,
        coalesce(date_diff('second', planned_delivery_time, actual_delivery_time) <= 1800, false) AS is_on_time,
        coalesce(order_qty > 0 AND delv_qty * 100 >= order_qty * 95, false) AS is_in_full
    FROM g
)
SELECT order_code, order_date, cust_code, de_obr, plant_name, file_date, order_qty, delv_qty, total_despachos,
       despachos_completos, planned_delivery_time, actual_delivery_time, delivery_delay_minutes, qty_fill_rate,
       is_on_time, is_in_full, is_on_time AND is_in_full AS is_otif,
       CASE WHEN is_on_time AND is_in_full THEN 'Perfect'
            WHEN is_in_full THEN 'Late'
            WHEN is_on_time THEN 'Short'
            ELSE 'Late&Short' END AS otif_category
FROM f
"""

PLANT_PUNCTUALITY_SQL = f"""
WITH o AS ({ORDER_OTIF_SQL})
SELECT plant_name, order_date, count(*) AS total_ordenes, sum(total_despachos) AS total_despachos,
       {half_up('count_if(is_on_time) * 100', 'count(*)', 2)} AS tasa_puntualidad_pct,
       {half_up('count_if(is_in_full) * 100', 'count(*)', 2)} AS tasa_completitud_pct,
       {half_up('count_if(is_on_time AND is_in_full) * 100', 'count(*)', 2)} AS tasa_otif_pct
FROM o GROUP BY plant_name, order_date
"""

TRUCK_CYCLES_SQL = f"""
WITH t AS ({LOADED_DISPATCHES}),
c AS (
    SELECT *,
        coalesce(tiempo_a_obra, 0) + coalesce(tiempo_espera, 0) + coalesce(tiempo_vaciado, 0)
            + coalesce(tiempo_salida, 0) + coalesce(tiempo_a_planta, 0) AS cyc,
        coalesce(tiempo_a_obra, 0) + coalesce(tiempo_a_planta, 0) AS transport
    FROM t
    WHERE start_time IS NOT NULL AND order_code IS NOT NULL AND truck_code IS NOT NULL AND plant_name IS NOT NULL
)
SELECT CAST(order_code AS VARCHAR) || '_' || truck_code || '_' || strftime(start_time, '%Y%m%d%H%M') AS despacho_id,
       order_code, truck_code, plant_name, start_time,
       cyc AS tiempo_ciclo_total,
       coalesce(tiempo_vaciado, 0) AS tiempo_productivo,
       transport AS tiempo_transporte,
       coalesce(tiempo_espera, 0) + coalesce(tiempo_salida, 0) AS tiempo_no_productivo,
       CASE WHEN cyc > 0 THEN {half_up('CAST(coalesce(tiempo_vaciado, 0) * 100 AS HUGEINT) * 100',
                                        'CAST(cyc * 100 AS HUGEINT)', 2)} ELSE 0 END AS eficiencia_ciclo,
       CASE WHEN cyc <= 120 THEN 'Rápido' WHEN cyc <= 180 THEN 'Normal' WHEN cyc <= 240 THEN 'Lento'
            ELSE 'Muy Lento' END AS categoria_ciclo,
       CAST(transport AS DOUBLE) / 60 * 30 AS distancia_estimada,
       CASE WHEN cyc > 0 THEN CAST(coalesce(delv_qty, 0) AS DOUBLE) / CAST(cyc AS DOUBLE) ELSE 0 END AS productividad,
       file_date
FROM c
"""

ZONE_SQL = """
CASE WHEN obra_latitud IS NULL OR obra_longitud IS NULL THEN 'ZONA_SIN_COORDENADAS'
     WHEN obra_longitud BETWEEN -77.2 AND -76.8 AND obra_latitud BETWEEN -12.0 AND -11.8 THEN 'ZONA_NORTE'
     WHEN obra_longitud BETWEEN -77.2 AND -76.8 AND obra_latitud BETWEEN -12.15 AND -12.0 THEN 'ZONA_CENTRO'
     WHEN obra_longitud BETWEEN -77.2 AND -76.8 AND obra_latitud BETWEEN -12.35 AND -12.15 THEN 'ZONA_SUR'
     WHEN obra_longitud BETWEEN -76.8 AND -76.5 THEN 'ZONA_ESTE'
     WHEN obra_longitud BETWEEN -77.5 AND -77.2 THEN 'ZONA_OESTE'
     WHEN obra_latitud BETWEEN -12.1 AND -11.9 AND obra_longitud BETWEEN -77.3 AND -77.0 THEN 'ZONA_CALLAO'
     ELSE 'ZONA_PERIFERICA' END
"""

ZONE_MONTH_DEMAND_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
d AS (SELECT *, {ZONE_SQL} AS zona_geografica_obra, strftime(order_date, '%Y-%m') AS periodo_mes
      FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL),
g AS (
    SELECT zona_geografica_obra, periodo_mes, count(*) AS lines, count(DISTINCT cust_code) AS clientes,
           count(DISTINCT co_obr) AS obras, sum(coalesce(order_qty, 0)) AS volumen_pedido,
           sum(coalesce(delv_qty, 0)) AS volumen_entregado
    FROM d GROUP BY 1, 2
)
SELECT *, CASE WHEN volumen_pedido > 0 THEN
    {half_up('CAST(volumen_entregado * 100 AS HUGEINT) * 100', 'CAST(volumen_pedido * 100 AS HUGEINT)', 2)}
    ELSE 0 END AS eficiencia_entrega_pct
FROM g
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
a AS (SELECT DISTINCT cust_code, date_trunc('month', order_date) AS mes
      FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT cust_code, min(mes) AS c FROM a GROUP BY 1),
o AS (SELECT strftime(f.c, '%Y-%m') AS cohort,
             CAST(date_diff('month', f.c, a.mes) AS INTEGER) AS month_offset, a.cust_code
      FROM a JOIN f USING (cust_code))
SELECT cohort, month_offset,
       (SELECT count(*) FROM f WHERE strftime(f.c, '%Y-%m') = o2.cohort) AS cohort_size,
       active
FROM (SELECT cohort, month_offset, count(*) AS active FROM o GROUP BY 1, 2) o2
"""

LANDING_FILE_MANIFEST_SQL = """
SELECT source_file, count(*) AS rows
FROM (SELECT source_file FROM order_landing UNION ALL SELECT source_file FROM dispatch_landing)
GROUP BY source_file
"""

LANDING_FILE_DATES_SQL = f"""
SELECT path,
       coalesce(nullif(regexp_extract(path, '^(.*?(?:^|/)\\w+_(\\d{{8}})\\.csv)(?:/|$)', 1), ''), path) AS file,
       CAST(try_strptime(nullif(regexp_extract(path, '^(.*?(?:^|/)\\w+_(\\d{{8}})\\.csv)(?:/|$)', 2), ''),
                         '%Y%m%d') AS DATE) AS file_date
FROM landing_files
"""

SALES_LINE_TOTALS_SQL = "SELECT producto, cantidad, precio, cantidad * precio AS total FROM sales_ledger"

PRODUCT_SALES_SUMMARY_SQL = """
SELECT producto, coalesce(sum(cantidad * precio), 0.0) AS total
FROM sales_ledger WHERE producto IS NOT NULL GROUP BY producto
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT cust_code, no_cli, corporative_segmentation, customer_behaviour_calification, average_delay, credit_line,
       available_credit,
       CASE WHEN credit_line > 0 THEN round(available_credit * 100 / credit_line, 2) END AS credit_utilization_pct,
       CASE WHEN average_delay <= 5 THEN 'Excelente' WHEN average_delay <= 15 THEN 'Bueno'
            WHEN average_delay <= 30 THEN 'Regular' ELSE 'Deficiente' END AS segmento_pago,
       CASE WHEN credit_line >= 500000 THEN 'Alto' WHEN credit_line >= 100000 THEN 'Medio'
            WHEN credit_line >= 20000 THEN 'Bajo' ELSE 'Mínimo' END AS segmento_credito,
       CASE WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'PREMIUM'
                 THEN CASE WHEN average_delay <= 10 THEN 'VIP' ELSE 'Premium' END
            WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'CORPORATIVO'
                 THEN CASE WHEN average_delay <= 15 THEN 'Corporativo A' ELSE 'Corporativo B' END
            WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'MASIVO' THEN 'Masivo A'
            WHEN customer_behaviour_calification = 'MALO' THEN 'Riesgo'
            ELSE 'Estándar' END AS segmento_principal,
       CASE WHEN customer_behaviour_calification = 'BUENO' AND available_credit * 100 / nullif(credit_line, 0) <= 30
                 AND credit_line > 0 THEN 'Alto Potencial'
            WHEN customer_behaviour_calification = 'BUENO' AND available_credit * 100 / nullif(credit_line, 0) <= 60
                 AND credit_line > 0 THEN 'Medio Potencial'
            WHEN credit_line > 0 AND available_credit * 100 / credit_line > 90 THEN 'Saturado'
            ELSE 'Bajo Potencial' END AS potencial_crecimiento,
       CASE WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'PREMIUM' THEN 1
            WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'CORPORATIVO' THEN 2
            WHEN customer_behaviour_calification = 'BUENO' AND corporative_segmentation = 'MASIVO' THEN 3
            WHEN customer_behaviour_calification = 'MALO' THEN 5 ELSE 4 END AS prioridad_comercial
FROM customer_landing
"""


def _rate(flag: str) -> str:
    return half_up(f"count_if({flag}) * 100", "count(*)", 2)


CUSTOMER_PUNCTUALITY_SQL = f"""
WITH o AS ({ORDER_OTIF_SQL})
SELECT cust_code, plant_name, count(*) AS total_ordenes, count_if(is_on_time) AS ordenes_puntuales,
       {_rate('is_on_time')} AS tasa_puntualidad_pct,
       count_if(is_otif) AS ordenes_perfectas,
       {_rate('is_otif')} AS tasa_otif_pct,
       CASE WHEN count_if(is_otif) * 100 >= 95 * count(*) THEN 'EXCELENTE'
            WHEN count_if(is_otif) * 100 >= 85 * count(*) THEN 'BUENO'
            WHEN count_if(is_otif) * 100 >= 70 * count(*) THEN 'REGULAR'
            ELSE 'NECESITA_MEJORA' END AS categoria_cliente,
       min(order_date) AS primera_orden, max(order_date) AS ultima_orden,
       CAST(date_diff('day', min(order_date), max(order_date)) + 1 AS INTEGER) AS dias_como_cliente
FROM o WHERE order_date >= DATE '2021-03-01' - INTERVAL 365 DAY
GROUP BY cust_code, plant_name
"""

SITE_PUNCTUALITY_SQL = f"""
WITH o AS ({ORDER_OTIF_SQL})
SELECT cust_code, de_obr, strftime(order_date, '%Y-%m') AS periodo_mes, count(*) AS total_ordenes,
       {_rate('is_on_time')} AS tasa_puntualidad_pct,
       {_rate('is_in_full')} AS tasa_completitud_pct,
       {_rate('is_otif')} AS tasa_otif_pct
FROM o GROUP BY 1, 2, 3
"""

DISTINCT_DISPATCH_TICKETS_SQL = f"""
SELECT tkt_code, order_code, plant_code, truck_code, delv_qty, start_time, file_date, source_file_path
FROM ({LOADED_DISPATCHES}) t
WHERE tkt_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tkt_code ORDER BY file_date DESC, source_file_path DESC) = 1
"""

WEEKDAY_HOUR_LOAD_PROFILE_SQL = f"""
SELECT plant_code, CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS tickets, count(DISTINCT CAST(start_time AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(start_time AS DATE)) AS tickets_per_day
FROM ({DISTINCT_DISPATCH_TICKETS_SQL}) d
WHERE start_time IS NOT NULL AND plant_code IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_MARKET_SHARE_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
m AS (
    SELECT cust_code, strftime(order_date, '%Y-%m') AS periodo_mes, count(*) AS total_pedidos_mes,
           sum(coalesce(order_qty, 0)) AS volumen_pedido_mes
    FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT *, sum(total_pedidos_mes) OVER (PARTITION BY periodo_mes) AS ml,
             sum(volumen_pedido_mes) OVER (PARTITION BY periodo_mes) AS mv FROM m)
SELECT cust_code, periodo_mes, total_pedidos_mes, volumen_pedido_mes,
       CAST(row_number() OVER (PARTITION BY periodo_mes ORDER BY volumen_pedido_mes DESC, cust_code) AS INTEGER)
           AS ranking_volumen_general_mes,
       CASE WHEN ml > 0 THEN {half_up('total_pedidos_mes * 100', 'ml', 3)} END AS participacion_pedidos_mercado_pct,
       CASE WHEN mv > 0 THEN {half_up('CAST(volumen_pedido_mes * 100 AS HUGEINT) * 100',
                                      'CAST(mv * 100 AS HUGEINT)', 3)} END AS participacion_volumen_mercado_pct
FROM t
"""

DAILY_ZONE_RANKING_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
d AS (
    SELECT cust_code, {ZONE_SQL} AS zona_geografica_obra, CAST(order_date AS DATE) AS fecha_pedido,
           sum(coalesce(order_qty, 0)) AS volumen_pedido_dia
    FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
),
t AS (SELECT *, sum(volumen_pedido_dia) OVER (PARTITION BY zona_geografica_obra, fecha_pedido) AS zv FROM d)
SELECT cust_code, zona_geografica_obra, fecha_pedido, volumen_pedido_dia,
       CAST(row_number() OVER (PARTITION BY zona_geografica_obra, fecha_pedido
                               ORDER BY volumen_pedido_dia DESC, cust_code) AS INTEGER) AS ranking_cliente_dia_zona,
       CASE WHEN zv > 0 THEN {half_up('CAST(volumen_pedido_dia * 100 AS HUGEINT) * 100',
                                      'CAST(zv * 100 AS HUGEINT)', 2)} END AS participacion_cliente_zona_dia_pct
FROM t
"""

SITE_QUADRANT_DENSITY_SQL = f"""
SELECT DISTINCT co_obr, obra_latitud, obra_longitud,
    CASE WHEN obra_latitud IS NULL OR obra_longitud IS NULL THEN 'SIN_COORDENADAS'
         WHEN obra_latitud >= -12.05 AND obra_longitud >= -77.05 THEN 'CUADRANTE_NOROESTE'
         WHEN obra_latitud >= -12.05 THEN 'CUADRANTE_NORESTE'
         WHEN obra_longitud >= -77.05 THEN 'CUADRANTE_SUROESTE'
         ELSE 'CUADRANTE_SURESTE' END AS cuadrante_obra,
    CASE WHEN obra_latitud IS NULL OR obra_longitud IS NULL THEN 'DENSIDAD_DESCONOCIDA'
         WHEN obra_latitud BETWEEN -12.08 AND -12.02 AND obra_longitud BETWEEN -77.08 AND -77.02
              THEN 'DENSIDAD_ALTA_COMERCIAL'
         WHEN obra_latitud BETWEEN -12.2 AND -11.9 AND obra_longitud BETWEEN -77.15 AND -76.9
              THEN 'DENSIDAD_MEDIA_RESIDENCIAL'
         WHEN obra_latitud NOT BETWEEN -12.3 AND -11.8 OR obra_longitud NOT BETWEEN -77.3 AND -76.7
              THEN 'DENSIDAD_BAJA_PERIFERICA'
         ELSE 'DENSIDAD_MEDIA_MIXTA' END AS densidad_urbana_obra
FROM ({LOADED_ORDERS}) l
"""


def signed_half_up(num: str, den: str, scale: int) -> str:
    """Half-up (away from zero at .5) of ``num / den`` for any sign of ``num`` and ``den > 0``."""
    return f"(sign({num}) * {half_up(f'abs({num})', den, scale)})"


MONTH_TO_DATE_ZONE_VOLUME_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
d AS (
    SELECT cust_code, {ZONE_SQL} AS zona_geografica_obra, CAST(order_date AS DATE) AS fecha_pedido,
           count(*) AS total_pedidos_dia, sum(coalesce(order_qty, 0)) AS volumen_pedido_dia
    FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *,
    sum(total_pedidos_dia) OVER w AS pedidos_acumulados_mes_zona,
    sum(volumen_pedido_dia) OVER w AS volumen_acumulado_mes_zona
FROM d
WINDOW w AS (PARTITION BY cust_code, zona_geografica_obra, date_trunc('month', fecha_pedido) ORDER BY fecha_pedido
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_VOLUME_GROWTH_SQL = f"""
WITH l AS ({LOADED_ORDERS}),
m AS (
    SELECT cust_code, strftime(order_date, '%Y-%m') AS periodo_mes,
           CAST(sum(coalesce(order_qty, 0)) * 100 AS HUGEINT) AS cents
    FROM l WHERE cust_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
w AS (
    SELECT *, lag(cents, 1) OVER c AS c1, lag(cents, 12) OVER c AS c12,
           sum(cents) OVER (c ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
           count(*) OVER (c ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
    FROM m WINDOW c AS (PARTITION BY cust_code ORDER BY periodo_mes)
)
SELECT cust_code, periodo_mes, cents / 100.0 AS volumen_pedido_mes,
       CASE WHEN c1 > 0 THEN {signed_half_up('(cents - c1) * 100', 'c1', 2)} END AS crecimiento_volumen_mes_pct,
       CASE WHEN c12 > 0 THEN {signed_half_up('(cents - c12) * 100', 'c12', 2)} END AS crecimiento_volumen_ano_pct,
       {half_up('s3', 'n3 * 100', 2)} AS promedio_movil_3m_volumen
FROM w
"""

ORDER_DISPATCH_RECONCILIATION_SQL = f"""
WITH o AS (
    SELECT order_code, sum(coalesce(order_qty, 0)) AS ordered
    FROM ({LOADED_ORDERS}) l WHERE order_code IS NOT NULL GROUP BY 1
),
d AS (
    SELECT * FROM ({LOADED_DISPATCHES}) x
    WHERE tkt_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tkt_code ORDER BY file_date DESC, source_file_path DESC) = 1
),
t AS (
    SELECT order_code, count(*) AS tickets, sum(coalesce(order_qty, 0)) AS dispatched,
           sum(coalesce(delv_qty, 0)) AS delivered
    FROM d WHERE order_code IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.order_code, t.order_code) AS order_code, o.ordered, coalesce(t.tickets, 0) AS tickets,
       t.dispatched, t.delivered,
       CASE WHEN t.order_code IS NULL THEN 'sin_despachos' WHEN o.order_code IS NULL THEN 'sin_pedido'
            ELSE 'ambos' END AS estado
FROM o FULL OUTER JOIN t ON o.order_code = t.order_code
"""

TRUCK_DAILY_TRIPS_SQL = f"""
WITH t AS (
    SELECT * FROM ({LOADED_DISPATCHES}) d
    WHERE tkt_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tkt_code ORDER BY file_date DESC, source_file_path DESC) = 1
),
g AS (
    SELECT truck_code, CAST(to_job_time AS DATE) AS dia, tkt_code, to_job_time, at_plant_time, delv_qty,
           greatest(date_diff('second', at_plant_time,
                    lead(to_job_time) OVER (PARTITION BY truck_code, CAST(to_job_time AS DATE)
                                            ORDER BY to_job_time, tkt_code)), 0) AS gap
    FROM t WHERE truck_code IS NOT NULL AND to_job_time IS NOT NULL AND at_plant_time IS NOT NULL
)
SELECT truck_code, dia, count(*) AS viajes, sum(coalesce(delv_qty, 0)) AS volumen,
       sum(date_diff('second', to_job_time, at_plant_time)) / 60.0 AS minutos_fuera,
       coalesce(sum(gap), 0) / 60.0 AS minutos_en_planta
FROM g GROUP BY 1, 2
"""

LANDING_HEADER_CHECK_SQL = f"""
WITH e AS (
    SELECT 'pedidos' AS entity, {[h for h in ORDERS.header_names]} AS expected
    UNION ALL SELECT 'despachos', {[h for h in DISPATCHES.header_names]}
),
h AS (SELECT path, string_split(header, ',') AS got, expected FROM landing_files JOIN e USING (entity))
SELECT path,
       list_sort(list_distinct(got)) = list_sort(expected) AS matches,
       got = expected AS same_order,
       array_to_string(list_filter(expected, lambda x: NOT list_contains(got, x)), ',') AS missing
FROM h
"""

PLANT_DAILY_SERVICE_SQL = f"""
WITH t AS (
    SELECT *, tiempo_a_obra + tiempo_espera + tiempo_vaciado + tiempo_a_planta AS cycle,
           coalesce(delv_qty >= order_qty * 0.95 AND date_diff('second', start_time, on_job_time) <= 1800, false)
               AS otif
    FROM ({LOADED_DISPATCHES}) d WHERE plant_code IS NOT NULL
)
SELECT plant_code, plant_name, plant_latitud, plant_longitud, CAST(order_date AS DATE) AS fecha_analisis, file_date,
       count(*) AS total_despachos, count(DISTINCT order_code) AS total_ordenes,
       count(DISTINCT cust_code) AS total_clientes, count(DISTINCT prod_code) AS productos_despachados,
       sum(delv_qty) AS volumen_total, CAST(sum(delv_qty) AS DOUBLE) / count(delv_qty) AS volumen_promedio,
       CAST(sum(cycle) AS DOUBLE) / count(cycle) AS tiempo_ciclo_promedio,
       CAST(sum(cycle) AS DOUBLE) / count(cycle) / 480 * 100 AS utilizacion_camiones,
       count_if(otif) AS despachos_otif, count_if(otif) * 100.0 / count(*) AS tasa_otif
FROM t GROUP BY 1, 2, 3, 4, 5, 6
"""


OTIF_DISTRIBUTION_SQL = f"""
WITH o AS ({ORDER_OTIF_SQL}),
g AS (
    SELECT otif_category, count(*) AS total_ordenes,
           sum(CAST(round(qty_fill_rate * 100) AS HUGEINT)) AS fill_cents, count(qty_fill_rate) AS n_fill,
           sum(CAST(date_diff('second', planned_delivery_time, actual_delivery_time) AS HUGEINT)) AS secs,
           count(delivery_delay_minutes) AS n_delay
    FROM o GROUP BY 1
)
SELECT otif_category, total_ordenes,
       CASE WHEN n_fill > 0 THEN {half_up('fill_cents', 'n_fill * 100', 2)} END AS fill_rate_promedio,
       CASE WHEN n_delay > 0 THEN {signed_half_up('secs', 'n_delay * 60', 1)} END AS delay_promedio_min,
       {half_up('total_ordenes * 100', 'sum(total_ordenes) OVER ()', 2)} AS porcentaje_total
FROM g
"""


RECENT_PLANT_ACTIVITY_SQL = f"""
WITH t AS (
    SELECT *, tiempo_a_obra + tiempo_espera + tiempo_vaciado + tiempo_a_planta AS cycle,
           coalesce(delv_qty >= order_qty * 0.95 AND date_diff('second', start_time, on_job_time) <= 1800, false)
               AS otif
    FROM ({LOADED_DISPATCHES}) d WHERE plant_code IS NOT NULL
),
s AS (
    SELECT plant_code, plant_name, CAST(order_date AS DATE) AS fecha_analisis, file_date,
           count(*) AS total_despachos, count(DISTINCT order_code) AS total_ordenes, sum(delv_qty) AS volumen_total,
           count_if(otif) AS n_otif, CAST(sum(cycle) * 100 AS HUGEINT) AS cycle_cents, count(cycle) AS n_cycle
    FROM t GROUP BY plant_code, plant_name, plant_latitud, plant_longitud, CAST(order_date AS DATE), file_date
)
SELECT plant_name, fecha_analisis, total_despachos, total_ordenes, volumen_total,
       {half_up('n_otif * 100', 'total_despachos', 1)} AS tasa_otif_pct,
       CASE WHEN n_cycle > 0 THEN {half_up('cycle_cents', 'n_cycle * 100', 1)} END AS tiempo_ciclo_min
FROM s
WHERE fecha_analisis >= DATE '2021-03-01' - INTERVAL 7 DAY
ORDER BY fecha_analisis DESC, total_despachos DESC, plant_code NULLS LAST, plant_name NULLS LAST,
         file_date NULLS LAST
LIMIT 20
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by dataset name."""
    return {
        "order_otif": ORDER_OTIF_SQL,
        "plant_punctuality": PLANT_PUNCTUALITY_SQL,
        "truck_cycles": TRUCK_CYCLES_SQL,
        "zone_month_demand": ZONE_MONTH_DEMAND_SQL,
        "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
        "landing_file_manifest": LANDING_FILE_MANIFEST_SQL,
        "landing_file_dates": LANDING_FILE_DATES_SQL,
        "sales_line_totals": SALES_LINE_TOTALS_SQL,
        "product_sales_summary": PRODUCT_SALES_SUMMARY_SQL,
        "customer_segments": CUSTOMER_SEGMENTS_SQL,
        "customer_punctuality": CUSTOMER_PUNCTUALITY_SQL,
        "site_punctuality": SITE_PUNCTUALITY_SQL,
        "distinct_dispatch_tickets": DISTINCT_DISPATCH_TICKETS_SQL,
        "weekday_hour_load_profile": WEEKDAY_HOUR_LOAD_PROFILE_SQL,
        "monthly_market_share": MONTHLY_MARKET_SHARE_SQL,
        "daily_zone_ranking": DAILY_ZONE_RANKING_SQL,
        "site_quadrant_density": SITE_QUADRANT_DENSITY_SQL,
        "month_to_date_zone_volume": MONTH_TO_DATE_ZONE_VOLUME_SQL,
        "monthly_volume_growth": MONTHLY_VOLUME_GROWTH_SQL,
        "order_dispatch_reconciliation": ORDER_DISPATCH_RECONCILIATION_SQL,
        "truck_daily_trips": TRUCK_DAILY_TRIPS_SQL,
        "landing_header_check": LANDING_HEADER_CHECK_SQL,
        "plant_daily_service": PLANT_DAILY_SERVICE_SQL,
        "otif_distribution": OTIF_DISTRIBUTION_SQL,
        "recent_plant_activity": RECENT_PLANT_ACTIVITY_SQL,
    }
