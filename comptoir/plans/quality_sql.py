"""DuckDB reference queries that define the expected data quality results on the same tables.

Records are unpivoted into ``cells``, one row per column, each with its raw ``text`` and its
parsed ``value`` as a canonical string.
"""

WITH_CELLS = r"""
WITH declared(entity, position, name, kind, required, fallback) AS (VALUES
    ('customers', 1, 'id_client', 'bigint', true, NULL),
    ('customers', 2, 'age', 'int', true, NULL),
    ('customers', 3, 'statut_membre', 'text', true, 'Active'),
    ('customers', 4, 'pays', 'text', true, NULL),
    ('customers', 5, 'date_inscription', 'date', true, NULL),
    ('product_groups', 1, 'id_group', 'bigint', true, NULL),
    ('product_groups', 2, 'nom_group', 'text', true, NULL),
    ('product_groups', 3, 'description', 'text', false, NULL),
    ('articles', 1, 'id_article', 'bigint', true, NULL),
    ('articles', 2, 'nom', 'text', true, NULL),
    ('articles', 3, 'couleur', 'text', false, NULL),
    ('articles', 4, 'prix', 'price', true, NULL),
    ('articles', 5, 'saison', 'text', false, NULL),
    ('articles', 6, 'note_moyenne', 'rating', false, NULL),
    ('article_product_groups', 1, 'id_article', 'bigint', true, NULL),
    ('article_product_groups', 2, 'id_group', 'bigint', true, NULL),
    ('purchases', 1, 'id_transaction', 'bigint', true, NULL),
    ('purchases', 2, 'id_client', 'bigint', true, NULL),
    ('purchases', 3, 'id_article', 'bigint', true, NULL),
    ('purchases', 4, 'date_achat', 'date', true, NULL),
    ('purchases', 5, 'quantite', 'int', true, NULL),
    ('purchases', 6, 'prix_total', 'amount', true, NULL),
    ('purchases', 7, 'canal', 'text', true, 'online')),
unique_keys(entity, key_name) AS (VALUES
    ('customers', 'id_client'), ('product_groups', 'id_group'), ('product_groups', 'nom_group'),
    ('articles', 'id_article'), ('article_product_groups', 'id_article,id_group'),
    ('purchases', 'id_transaction')),
foreign_keys(entity, name, parent) AS (VALUES
    ('article_product_groups', 'id_article', 'articles'),
    ('article_product_groups', 'id_group', 'product_groups'),
    ('purchases', 'id_client', 'customers'), ('purchases', 'id_article', 'articles')),
split AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) FOR field IN
               regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM csv_lines),
texts AS (
    SELECT id_file, line.line_no, declared.*, NOT list_contains(header.fields, name) AS absent,
           if(absent, fallback, nullif(line.fields[list_position(header.fields, name)], '')) AS text
    FROM split line JOIN split header USING (id_file) JOIN declared ON declared.entity = line.entity
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.raw_line <> ''),
cells AS MATERIALIZED (
    SELECT *, CASE
        WHEN kind = 'text' THEN text
        WHEN kind = 'bigint' AND text SIMILAR TO '-?\d+' THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN kind = 'int' AND text SIMILAR TO '-?\d+' THEN try_cast(text AS INT)::VARCHAR
        WHEN kind = 'price' AND text SIMILAR TO '-?\d+(\.\d\d?)?'
            THEN try_cast(text AS DECIMAL(8,2))::VARCHAR
        WHEN kind = 'amount' AND text SIMILAR TO '-?\d+(\.\d\d?)?'
            THEN try_cast(text AS DECIMAL(10,2))::VARCHAR
        WHEN kind = 'rating' AND text SIMILAR TO '-?\d+(\.\d)?'
            THEN try_cast(text AS DECIMAL(3,1))::VARCHAR
        WHEN kind = 'date' AND text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001'
            THEN try_cast(text AS DATE)::VARCHAR END AS value,
        text IS NOT NULL AND value IS NULL AS ill_typed,
        coalesce(CASE WHEN name = 'age' THEN value::INT NOT BETWEEN 0 AND 120
                      WHEN name IN ('prix', 'quantite') THEN value::DOUBLE <= 0 END, false)
            AS out_of_range
    FROM texts),
records AS (
    SELECT entity, id_file, line_no, list(value ORDER BY position) AS content,
           CASE WHEN bool_or(ill_typed) THEN 'bad_type'
                WHEN bool_or(required AND text IS NULL) THEN 'missing'
                WHEN bool_or(out_of_range) THEN 'out_of_range' END AS fault
    FROM cells GROUP BY ALL),
keyed AS (
    FROM records NATURAL JOIN (
        SELECT id_file, line_no, key_name, string_agg(value, ',' ORDER BY position) AS key_value
        FROM cells JOIN unique_keys USING (entity) WHERE name IN string_split(key_name, ',')
        GROUP BY ALL HAVING count(value) = count(*))),
pointers AS (FROM cells NATURAL JOIN foreign_keys WHERE value IS NOT NULL),
dangling AS (FROM pointers ANTI JOIN keyed ON keyed.entity = parent AND key_value = value)
"""

TYPED_PURCHASES = f"""
{WITH_CELLS}
SELECT id_file, line_no, content[1]::BIGINT AS id_transaction, content[2]::BIGINT AS id_client,
       content[3]::BIGINT AS id_article, content[4]::DATE AS date_achat,
       content[5]::INT AS quantite, content[6]::DECIMAL(10,2) AS prix_total, content[7] AS canal,
       coalesce(bad_columns, '') AS bad_columns
FROM (SELECT id_file, line_no, list(value ORDER BY position) AS content,
             string_agg(name, ',' ORDER BY position) FILTER (ill_typed) AS bad_columns
      FROM cells WHERE entity = 'purchases' GROUP BY ALL)
"""

NULL_COUNTS = f"""
{WITH_CELLS}
SELECT entity, name AS column_name, count(line_no) AS n_records,
       count(line_no) FILTER (text IS NULL) AS n_null, count(*) FILTER (ill_typed) AS n_ill_typed
FROM declared LEFT JOIN cells USING (entity, name) WHERE declared.required GROUP BY ALL
"""

RANGE_VIOLATIONS = f"""
{WITH_CELLS}
SELECT id_file, line_no, entity, name AS column_name, value::DECIMAL(20,2) AS valeur
FROM cells WHERE out_of_range
"""

DUPLICATE_KEYS = f"""
{WITH_CELLS}
SELECT entity, key_name, key_value, count(*) AS n_records, count(DISTINCT content) AS n_versions
FROM keyed GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_KEYS = f"""
{WITH_CELLS}
SELECT entity, name AS column_name, value::BIGINT AS missing_id, count(*) AS n_records
FROM dangling GROUP BY ALL
"""

DEFAULT_ORIGINS = f"""
{WITH_CELLS}
SELECT entity, CASE WHEN absent THEN 'default' WHEN text IS NULL THEN 'missing' ELSE 'given' END
           AS origin,
       text AS valeur, count(*) AS n_records
FROM cells WHERE fallback IS NOT NULL GROUP BY ALL
"""
