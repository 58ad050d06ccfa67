"""Plain-SQL statements of what the export jobs compute, for checking the Spark jobs with an
independent engine (DuckDB) over the same input tables registered as views under their
names (export_records, export_countries, export_products)."""

# Silver rows: complete, readable year, finite non-negative value, codes in both lists,
# names from the lists, one row per key with the smallest Export_Units text.
SILVER_SQL = """
WITH typed AS (
  SELECT *, try_cast(trim(Year) AS INTEGER) AS y, try_cast(trim(Month) AS INTEGER) AS m,
         try_cast(trim(Export_Value_USD) AS DOUBLE) AS v
  FROM export_records
  WHERE Country_Code IS NOT NULL AND Product_Code IS NOT NULL AND Year IS NOT NULL
    AND Export_Value_USD IS NOT NULL AND Country_Name IS NOT NULL AND Product_Name IS NOT NULL
    AND Product_Category IS NOT NULL AND Region IS NOT NULL
)
SELECT c.Country_Name, t.Country_Code, t.y AS Year, t.m AS Month, t.Product_Code,
       p.Product_Name, p.Product_Category, c.Region, t.v AS Export_Value_USD,
       min(t.Export_Units) AS Export_Units
FROM typed t
JOIN export_countries c ON t.Country_Code = c.Country_Code
JOIN export_products p ON t.Product_Code = p.Product_Code
WHERE t.y IS NOT NULL AND t.v IS NOT NULL AND isfinite(t.v) AND t.v >= 0
GROUP BY c.Country_Name, t.Country_Code, t.y, t.m, t.Product_Code, p.Product_Name,
         p.Product_Category, c.Region, t.v
"""

COUNTRY_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_SQL}),
totals AS (
  SELECT Country_Name, Country_Code, Year,
         CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value
  FROM silver GROUP BY Country_Name, Country_Code, Year
)
SELECT Country_Name, Country_Code, Year, Total_Export_Value,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY Total_Export_Value DESC) AS INTEGER) AS Rank
FROM totals
"""

COUNTRY_GROWTH_SQL = f"""
WITH cp AS ({COUNTRY_PERFORMANCE_SQL}),
lagged AS (
  SELECT *, lag(Total_Export_Value) OVER (PARTITION BY Country_Code ORDER BY Year) AS Prev_Year_Export
  FROM cp
)
SELECT Country_Name, Country_Code, Year, Total_Export_Value, Rank, Prev_Year_Export,
       (Total_Export_Value - Prev_Year_Export) / nullif(Prev_Year_Export, 0) * 100 AS YoY_Growth_Percent
FROM lagged
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_SQL}),
totals AS (
  SELECT Product_Category, Year,
         CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value
  FROM silver GROUP BY Product_Category, Year
)
SELECT Product_Category, Year, Total_Export_Value,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY Total_Export_Value DESC) AS INTEGER) AS Rank
FROM totals
"""

PRODUCT_GROWTH_SQL = f"""
WITH pp AS ({PRODUCT_PERFORMANCE_SQL}),
lagged AS (
  SELECT *, lag(Total_Export_Value) OVER (PARTITION BY Product_Category ORDER BY Year) AS Prev_Year_Export
  FROM pp
)
SELECT Product_Category, Year, Total_Export_Value, Rank, Prev_Year_Export,
       (Total_Export_Value - Prev_Year_Export) / nullif(Prev_Year_Export, 0) * 100 AS YoY_Growth_Percent
FROM lagged
"""

REGION_PERFORMANCE_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT Region, Year, CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value
FROM silver GROUP BY Region, Year
"""

REGION_PRODUCT_MATRIX_SQL = f"""
WITH silver AS ({SILVER_SQL})
SELECT Region, Product_Category, Year,
       CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value
FROM silver GROUP BY Region, Product_Category, Year
"""

EMERGING_MARKETS_SQL = f"""
WITH g AS ({COUNTRY_GROWTH_SQL})
SELECT Country_Name, Country_Code, CAST(count(*) AS BIGINT) AS Years_Growing,
       CASE WHEN count(*) >= 2 THEN 'YES' ELSE 'NO' END AS Emerging_Flag
FROM g WHERE YoY_Growth_Percent > 10
GROUP BY Country_Name, Country_Code
"""

TOTAL_EXPORT_VALUE_SQL = f"""
WITH cp AS ({COUNTRY_PERFORMANCE_SQL})
SELECT CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) AS total_export_value FROM cp
"""

EXPORTING_COUNTRY_COUNT_SQL = f"""
WITH g AS ({COUNTRY_GROWTH_SQL})
SELECT CAST(count(DISTINCT Country_Code) AS BIGINT) AS exporting_countries FROM g
"""

EMERGING_MARKET_COUNT_SQL = f"""
WITH e AS ({EMERGING_MARKETS_SQL})
SELECT CAST(count(DISTINCT Country_Code) AS BIGINT) AS emerging_markets FROM e WHERE Emerging_Flag = 'YES'
"""

TOP_REGION_SQL = f"""
WITH r AS ({REGION_PERFORMANCE_SQL})
SELECT Region, CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) AS total_export_value
FROM r GROUP BY Region ORDER BY total_export_value DESC, Region ASC LIMIT 1
"""

TOP_COUNTRY_SQL = f"""
WITH cp AS ({COUNTRY_PERFORMANCE_SQL})
SELECT Country_Name, CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) AS total_export_value
FROM cp GROUP BY Country_Name ORDER BY total_export_value DESC, Country_Name ASC LIMIT 1
"""

EXPORT_KPIS_SQL = f"""
SELECT (SELECT total_export_value FROM ({TOTAL_EXPORT_VALUE_SQL})) AS total_export_value,
       (SELECT exporting_countries FROM ({EXPORTING_COUNTRY_COUNT_SQL})) AS exporting_countries,
       (SELECT Region FROM ({TOP_REGION_SQL})) AS top_region,
       (SELECT total_export_value FROM ({TOP_REGION_SQL})) AS top_region_value,
       (SELECT emerging_markets FROM ({EMERGING_MARKET_COUNT_SQL})) AS emerging_markets,
       (SELECT Country_Name FROM ({TOP_COUNTRY_SQL})) AS top_country,
       (SELECT total_export_value FROM ({TOP_COUNTRY_SQL})) AS top_country_value
"""

ORPHAN_KEYS_SQL = """
SELECT 'country' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.Country_Code) AS BIGINT) AS orphan_codes
FROM export_records f
WHERE NOT EXISTS (SELECT 1 FROM export_countries c WHERE c.Country_Code = f.Country_Code)
UNION ALL
SELECT 'product', CAST(count(*) AS BIGINT), CAST(count(DISTINCT f.Product_Code) AS BIGINT)
FROM export_records f
WHERE NOT EXISTS (SELECT 1 FROM export_products p WHERE p.Product_Code = f.Product_Code)
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH typed AS (
  SELECT *, try_cast(trim(Year) AS INTEGER) AS y, try_cast(trim(Export_Value_USD) AS DOUBLE) AS v,
         (Country_Code IS NOT NULL AND Product_Code IS NOT NULL AND Year IS NOT NULL
          AND Export_Value_USD IS NOT NULL AND Country_Name IS NOT NULL AND Product_Name IS NOT NULL
          AND Product_Category IS NOT NULL AND Region IS NOT NULL) AS nn
  FROM export_records
),
valid AS (SELECT * FROM typed WHERE nn AND y IS NOT NULL AND v IS NOT NULL AND isfinite(v) AND v >= 0),
std AS (
  SELECT * FROM valid
  WHERE Country_Code IN (SELECT Country_Code FROM export_countries)
    AND Product_Code IN (SELECT Product_Code FROM export_products)
)
SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS rows FROM export_records
UNION ALL SELECT 'non_null', CAST(count(*) AS BIGINT) FROM typed WHERE nn
UNION ALL SELECT 'valid_value', CAST(count(*) AS BIGINT) FROM valid
UNION ALL SELECT 'standardized', CAST(count(*) AS BIGINT) FROM std
UNION ALL SELECT 'deduplicated', CAST(count(*) AS BIGINT) FROM ({SILVER_SQL})
"""

DUPLICATE_KEY_GROUPS_SQL = """
WITH g AS (
  SELECT count(*) AS n FROM export_records
  GROUP BY Country_Code, Product_Code, Year, Month, Export_Value_USD
)
SELECT CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_key_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows
FROM g
"""

ROWS_WITH_NULLS_SQL = """
SELECT Country_Name, Country_Code, Year, Month, Product_Code, Product_Name, Product_Category,
       Region, Export_Value_USD, Export_Units
FROM export_records
WHERE Country_Name IS NULL OR Product_Name IS NULL OR Region IS NULL OR Export_Value_USD IS NULL
"""

NEGATIVE_VALUES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS negative_rows FROM export_records
WHERE try_cast(trim(Export_Value_USD) AS DOUBLE) < 0
"""

SILVER_CHECKS_SQL = """
SELECT 'null_required' AS "check", CAST(0 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'negative_value', 0, true
UNION ALL SELECT 'duplicate_key', 0, true
"""

BRONZE_REPORT_SQL = """
SELECT 'bronze_export_records' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM export_countries c
                                               WHERE c.Country_Code = f.Country_Code)) AS BIGINT)
         AS orphan_country_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM export_products p
                                               WHERE p.Product_Code = f.Product_Code)) AS BIGINT)
         AS orphan_product_rows
FROM export_records f
UNION ALL SELECT 'bronze_export_countries', count(*), NULL, NULL FROM export_countries
UNION ALL SELECT 'bronze_export_products', count(*), NULL, NULL FROM export_products
"""

GOLD_REPORT_SQL = f"""
SELECT 'gold_country_performance' AS mart, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) AS total_export_value
FROM ({COUNTRY_PERFORMANCE_SQL})
UNION ALL SELECT 'gold_country_growth_trends', count(*),
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) FROM ({COUNTRY_GROWTH_SQL})
UNION ALL SELECT 'gold_product_performance', count(*),
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) FROM ({PRODUCT_PERFORMANCE_SQL})
UNION ALL SELECT 'gold_product_growth_trends', count(*),
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) FROM ({PRODUCT_GROWTH_SQL})
UNION ALL SELECT 'gold_region_performance', count(*),
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) FROM ({REGION_PERFORMANCE_SQL})
UNION ALL SELECT 'gold_region_product_matrix', count(*),
       CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) AS DOUBLE) FROM ({REGION_PRODUCT_MATRIX_SQL})
UNION ALL SELECT 'gold_emerging_markets', count(*), NULL FROM ({EMERGING_MARKETS_SQL})
"""

FULL_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, table_name, rows FROM ({BRONZE_REPORT_SQL})
UNION ALL SELECT 'silver', 'silver_exports', CAST(count(*) AS BIGINT) FROM ({SILVER_SQL})
UNION ALL SELECT 'gold', mart, rows FROM ({GOLD_REPORT_SQL})
"""

REGION_SHARE_SQL = f"""
WITH silver AS ({SILVER_SQL}),
c AS (
  SELECT Region, Country_Code, Country_Name, Year,
         CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value
  FROM silver GROUP BY Region, Country_Code, Country_Name, Year
),
r AS (
  SELECT *, CAST(sum(CAST(Total_Export_Value AS DECIMAL(30,2))) OVER (PARTITION BY Region, Year) AS DOUBLE)
              AS Region_Total
  FROM c
)
SELECT Region, Year, Country_Name, Country_Code, Total_Export_Value, Region_Total,
       Total_Export_Value / nullif(Region_Total, 0) * 100 AS Share_Percent,
       CAST(dense_rank() OVER (PARTITION BY Region, Year ORDER BY Total_Export_Value DESC) AS INTEGER)
         AS Rank_In_Region
FROM r
"""

CATEGORY_TOTALS_SQL = f"""
SELECT Country_Code, Product_Category, Year, CAST(sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS DOUBLE) AS Total_Export_Value,
       CAST(count(*) AS BIGINT) AS Shipments
FROM ({SILVER_SQL}) GROUP BY Country_Code, Product_Category, Year
"""

REJECTED_RECORDS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN Country_Code IS NULL OR Product_Code IS NULL OR Year IS NULL OR Export_Value_USD IS NULL OR Country_Name IS NULL
      OR Product_Name IS NULL OR Product_Category IS NULL OR Region IS NULL THEN 'missing_value'
    WHEN try_cast(trim(Year) AS INTEGER) IS NULL OR NOT coalesce(isfinite(try_cast(trim(Export_Value_USD) AS DOUBLE)), false)
      OR try_cast(trim(Export_Value_USD) AS DOUBLE) < 0 THEN 'invalid_value'
    WHEN Country_Code NOT IN (SELECT Country_Code FROM export_countries)
      OR Product_Code NOT IN (SELECT Product_Code FROM export_products) THEN 'unknown_code' END AS reason
  FROM export_records
) WHERE reason IS NOT NULL
"""

GROWTH_DRIVERS_SQL = f"""
WITH s AS ({SILVER_SQL}),
v AS (SELECT Country_Code, Year, Product_Category, sum(CAST(Export_Value_USD AS DECIMAL(20,2))) AS v FROM s GROUP BY ALL),
y AS (SELECT Country_Code, Year, lag(Year) OVER w AS py, lag(sum(v)) OVER w AS total FROM v GROUP BY Country_Code, Year
      WINDOW w AS (PARTITION BY Country_Code ORDER BY Year)),
k AS (SELECT DISTINCT y.Country_Code, y.Year, y.py, y.total, v.Product_Category
      FROM y JOIN v ON v.Country_Code = y.Country_Code AND v.Year IN (y.Year, y.py) WHERE py IS NOT NULL)
SELECT k.Country_Code, k.Year, k.Product_Category, k.py AS Prev_Year, CAST(coalesce(a.v, 0) AS DOUBLE) AS Export_Value,
       CAST(coalesce(b.v, 0) AS DOUBLE) AS Prev_Export_Value, CAST(coalesce(a.v, 0) - coalesce(b.v, 0) AS DOUBLE) AS Change_USD,
       CASE WHEN k.total <> 0 THEN CAST(coalesce(a.v, 0) - coalesce(b.v, 0) AS DOUBLE) / CAST(k.total AS DOUBLE) * 100 END AS Growth_Points
FROM k LEFT JOIN v a ON a.Country_Code = k.Country_Code AND a.Year = k.Year AND a.Product_Category = k.Product_Category
LEFT JOIN v b ON b.Country_Code = k.Country_Code AND b.Year = k.py AND b.Product_Category = k.Product_Category
"""
