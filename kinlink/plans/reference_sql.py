"""Reference SQL (DuckDB dialect) stating what the core queries return.

Each constant is a complete query over views named ``accounts``,
``locations``, ``contacts``, ``email_exclusions`` and ``customer_history``.
They are written independently of the Spark code, row by row in plain SQL
(window ``row_number`` for survivors and for numbering), and the tests compare
each Spark job with its constant. DuckDB upper-cases 'ß' to 'ẞ' where Spark
gives 'SS', so the SQL spells that mapping out.
"""

from __future__ import annotations


def _upper(x: str) -> str:
    return f"upper(replace({x}, 'ß', 'SS'))"


def _clean(x: str) -> str:
    # Commas become spaces, . * ' " / ! are deleted, outer whitespace stripped.
    ws = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
    return f"regexp_replace(translate({x}, ',.*''\"/!', ' '), '^{ws}+|{ws}+$', '', 'g')"


def _email_clean(x: str) -> str:
    return f"translate({x}, ',*''\"', '')"


_KEY = "dl_file_prefix, dl_file_timestamp, dl_line_no"

_PREPARED_LOCATIONS = f"""
loc_scan AS (
  SELECT dl_file_prefix, dl_file_timestamp, dl_line_no, dl_filename, user_id,
         concat_ws(' ', coalesce(addr_line1, ''), coalesce(addr_line2, ''), coalesce(addr_line3, ''),
                   coalesce(addr_line4, ''), coalesce(addr_line5, ''), coalesce(addr_line6, '')) AS orig_addr_lines,
         addr_locality_code AS orig_post_code,
         {_upper("trim(regexp_replace(addr_locality_code, ' +', ' ', 'g'), ' ')")} AS std_post_code
  FROM locations
  WHERE trim(addr_locality_code, ' ') <> ''
), loc_std AS (
  SELECT *, {_upper("trim(orig_addr_lines, ' ')")} AS a16
  FROM loc_scan
  WHERE std_post_code NOT IN ('', '-', '.', 'NULL')
), loc_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_KEY}, a16, std_post_code
    ORDER BY dl_filename NULLS FIRST, user_id NULLS FIRST, orig_addr_lines NULLS FIRST,
             orig_post_code NULLS FIRST) AS rn
  FROM loc_std
), prepared_locations AS (
  SELECT dl_file_timestamp, dl_file_prefix, dl_filename, dl_line_no, user_id,
         {_clean("a16")} AS std_addr_lines, orig_addr_lines, orig_post_code, std_post_code
  FROM loc_ranked WHERE rn = 1
)"""

_PREPARED_NAMES = f"""
acc_scan AS (
  SELECT dl_file_prefix, dl_file_timestamp, dl_line_no, dl_filename, user_id,
         title, first_name, last_name, middle_names
  FROM accounts
  WHERE trim(title, ' ') <> '' AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), acc_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {_KEY}, title, first_name, last_name, middle_names
    ORDER BY dl_filename NULLS FIRST, user_id NULLS FIRST) AS rn
  FROM acc_scan
), acc_std AS (
  SELECT *,
         {_clean(f"trim({_upper('title')}, ' ')")} AS upr_title,
         {_clean(f"trim({_upper('first_name')}, ' ')")} AS upr_fname,
         {_clean(f"trim({_upper('last_name')}, ' ')")} AS upr_lname,
         {_clean(f"trim({_upper('middle_names')}, ' ')")} AS upr_mname
  FROM acc_ranked WHERE rn = 1
), prepared_names AS (
  SELECT a.upr_title, a.upr_lname, a.upr_fname, a.upr_mname, l.std_addr_lines, l.std_post_code,
         a.user_id, a.title, a.last_name, a.first_name, a.middle_names, l.orig_addr_lines,
         l.orig_post_code, a.dl_filename, a.dl_file_timestamp, a.dl_file_prefix, a.dl_line_no
  FROM acc_std a JOIN prepared_locations l
    ON a.dl_file_prefix = l.dl_file_prefix AND a.dl_file_timestamp = l.dl_file_timestamp
   AND a.dl_line_no = l.dl_line_no
)"""

_PREPARED_EMAILS = f"""
con_norm AS (
  SELECT dl_file_prefix, dl_file_timestamp, dl_line_no, dl_filename, lower(trim(email_id, ' ')) AS email_id
  FROM contacts WHERE email_id IS NOT NULL
), excl AS (
  SELECT DISTINCT lower(trim(email_address, ' ')) AS email_address
  FROM email_exclusions WHERE email_address IS NOT NULL
), con_dedup AS (
  SELECT min(dl_filename) AS dl_filename, dl_line_no, dl_file_prefix, dl_file_timestamp, email_id
  FROM con_norm GROUP BY {_KEY}, email_id
), con_kept AS (
  SELECT * FROM con_dedup c
  WHERE NOT EXISTS (SELECT 1 FROM excl x WHERE x.email_address = c.email_id)
    AND string_split(email_id, '@')[2] IS NOT NULL
), prepared_emails AS (
  SELECT dl_filename, dl_line_no, dl_file_prefix, dl_file_timestamp, email_id,
         {_email_clean("trim(string_split(email_id, '@')[1], ' ')")} AS std_email_str,
         {_email_clean("trim(string_split(email_id, '@')[2], ' ')")} AS std_email_domain
  FROM con_kept
)"""

_COMBINED = """
combined AS (
  SELECT coalesce(n.dl_filename, m.dl_filename) AS dl_filename,
         coalesce(n.dl_line_no, m.dl_line_no) AS dl_line_no,
         n.title, n.first_name, n.last_name, n.middle_names,
         n.upr_title, n.upr_fname, n.upr_lname, n.upr_mname,
         n.orig_addr_lines, n.orig_post_code, n.std_addr_lines, n.std_post_code,
         m.email_id,
         coalesce(m.std_email_str || '@' || m.std_email_domain, '') AS std_email_id,
         coalesce(n.dl_file_prefix, m.dl_file_prefix) AS data_source
  FROM prepared_names n FULL OUTER JOIN prepared_emails m
    ON n.dl_file_prefix = m.dl_file_prefix AND n.dl_file_timestamp = m.dl_file_timestamp
   AND n.dl_line_no = m.dl_line_no
)"""

_CUSTOMERS = """
identities AS (
  SELECT DISTINCT upr_title AS std_title, upr_lname AS std_lname, upr_fname AS std_fname,
         upr_mname AS std_mnames, std_addr_lines, std_post_code, std_email_id
  FROM combined
), customers AS (
  SELECT row_number() OVER (ORDER BY std_title NULLS FIRST, std_lname NULLS FIRST, std_fname NULLS FIRST,
           std_mnames NULLS FIRST, std_addr_lines NULLS FIRST, std_post_code NULLS FIRST,
           std_email_id NULLS FIRST) AS customer_id, *
  FROM identities
), details AS (
  SELECT c.customer_id, b.title AS orig_title, b.last_name AS orig_lname, b.first_name AS orig_fname,
         b.middle_names AS orig_mnames, b.orig_addr_lines, b.orig_post_code, b.email_id AS orig_email_id,
         b.dl_filename, b.dl_line_no, CAST(1 AS INTEGER) AS match_rule_id,
         'STRING EXACT MATCH' AS match_rule_desc, b.data_source
  FROM combined b JOIN customers c
    ON b.upr_title IS NOT DISTINCT FROM c.std_title AND b.upr_lname IS NOT DISTINCT FROM c.std_lname
   AND b.upr_fname IS NOT DISTINCT FROM c.std_fname AND b.upr_mname IS NOT DISTINCT FROM c.std_mnames
   AND b.std_addr_lines IS NOT DISTINCT FROM c.std_addr_lines
   AND b.std_post_code IS NOT DISTINCT FROM c.std_post_code
   AND b.std_email_id IS NOT DISTINCT FROM c.std_email_id
), staged_customers AS (
  SELECT customer_id, coalesce(std_title, 'NoTitle') AS std_title, coalesce(std_lname, 'NoLName') AS std_lname,
         coalesce(std_fname, 'NoFName') AS std_fname, coalesce(std_mnames, 'NoMname') AS std_mnames,
         coalesce(std_addr_lines, 'NoAddLn') AS std_addr_lines, coalesce(std_post_code, 'NoZipCd') AS std_post_code,
         coalesce(std_email_id, 'NoEmail') AS std_email_id
  FROM customers
)"""

_ALL = "WITH" + ",".join([_PREPARED_LOCATIONS, _PREPARED_NAMES, _PREPARED_EMAILS, _COMBINED, _CUSTOMERS])

PREPARED_LOCATIONS_SQL = "WITH" + _PREPARED_LOCATIONS + "\nSELECT * FROM prepared_locations"
PREPARED_NAMES_SQL = "WITH" + _PREPARED_LOCATIONS + "," + _PREPARED_NAMES + "\nSELECT * FROM prepared_names"
PREPARED_EMAILS_SQL = "WITH" + _PREPARED_EMAILS + "\nSELECT * FROM prepared_emails"
COMBINED_RECORDS_SQL = _ALL + "\nSELECT * FROM combined"
DISTINCT_IDENTITIES_SQL = _ALL + "\nSELECT * FROM identities"
CUSTOMER_IDS_SQL = _ALL + "\nSELECT * FROM customers"
MATCH_DETAILS_SQL = _ALL + "\nSELECT * FROM details"
STAGED_CUSTOMERS_SQL = _ALL + """
SELECT *, std_title || ';' || std_lname || ';' || std_fname || ';' || std_mnames || ';' || std_addr_lines
          || ';' || std_post_code || ';' || std_email_id AS uniq_string_key
FROM staged_customers"""


def _with(*fragments: str) -> str:
    return "WITH" + ",".join(fragments) + "\n"


_LINEAGE = "dl_file_prefix, dl_file_timestamp, dl_line_no, dl_filename"

# --- scans and single steps -----------------------------------------------------------

SCANNED_LOCATIONS_SQL = f"""
SELECT {_LINEAGE}, user_id, addr_line1, addr_line2, addr_line3, addr_line4, addr_line5, addr_line6,
       addr_locality_code
FROM locations WHERE trim(addr_locality_code, ' ') <> ''"""

SCANNED_ACCOUNTS_SQL = f"""
SELECT {_LINEAGE}, user_id, title, first_name, last_name, middle_names
FROM accounts
WHERE trim(title, ' ') <> '' AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''"""

SCANNED_CONTACTS_SQL = """
SELECT dl_filename, dl_line_no, dl_file_prefix, dl_file_timestamp, lower(trim(email_id, ' ')) AS email_id
FROM (SELECT DISTINCT dl_filename, dl_line_no, dl_file_prefix, dl_file_timestamp, email_id
      FROM contacts WHERE email_id IS NOT NULL)"""

SCANNED_EXCLUSIONS_SQL = "SELECT lower(trim(email_address, ' ')) AS email_address FROM email_exclusions"

_ORIG_ADDR = ("concat_ws(' ', coalesce(addr_line1, ''), coalesce(addr_line2, ''), coalesce(addr_line3, ''), "
              "coalesce(addr_line4, ''), coalesce(addr_line5, ''), coalesce(addr_line6, ''))")
_STD_POST = _upper("trim(regexp_replace(addr_locality_code, ' +', ' ', 'g'), ' ')")

ASSEMBLED_ADDRESS_SQL = f"""
SELECT {_LINEAGE}, {_ORIG_ADDR} AS orig_addr_lines, {_upper(f"trim({_ORIG_ADDR}, ' ')")} AS std_addr_lines16
FROM locations"""

STANDARD_POSTCODE_SQL = f"""
SELECT {_LINEAGE}, addr_locality_code AS orig_post_code, {_STD_POST} AS std_post_code FROM locations"""

VALID_POSTCODES_SQL = f"""
SELECT * FROM (SELECT {_LINEAGE}, addr_locality_code, {_STD_POST} AS std_post_code FROM locations)
WHERE std_post_code NOT IN ('', '-', '.', 'NULL')"""

STANDARD_ADDRESS_SQL = f"""
SELECT {_LINEAGE}, {_clean(_upper(f"trim({_ORIG_ADDR}, ' ')"))} AS std_addr_lines FROM locations"""

STANDARD_NAMES_SQL = f"""
SELECT {_LINEAGE}, user_id,
       {_clean(f"trim({_upper('title')}, ' ')")} AS upr_title,
       {_clean(f"trim({_upper('first_name')}, ' ')")} AS upr_fname,
       {_clean(f"trim({_upper('last_name')}, ' ')")} AS upr_lname,
       {_clean(f"trim({_upper('middle_names')}, ' ')")} AS upr_mname
FROM accounts"""

COMPLETE_NAMES_SQL = f"""
SELECT *,
       {_clean(f"trim({_upper('title')}, ' ')")} AS upr_title,
       {_clean(f"trim({_upper('first_name')}, ' ')")} AS upr_fname,
       {_clean(f"trim({_upper('last_name')}, ' ')")} AS upr_lname,
       {_clean(f"trim({_upper('middle_names')}, ' ')")} AS upr_mname
FROM ({SCANNED_ACCOUNTS_SQL})"""

_SPLIT = f"""
split AS (
  SELECT {_LINEAGE}, email_id,
         trim(string_split(email_id, '@')[1], ' ') AS email_str,
         trim(string_split(email_id, '@')[2], ' ') AS email_domain
  FROM (SELECT {_LINEAGE}, lower(trim(email_id, ' ')) AS email_id FROM contacts)
)"""

NORMALIZED_EMAILS_SQL = f"SELECT {_LINEAGE}, lower(trim(email_id, ' ')) AS email_id FROM contacts"
SPLIT_EMAILS_SQL = _with(_SPLIT) + "SELECT * FROM split"
NUMERIC_EMAIL_FLAGS_SQL = _with(_SPLIT) + f"""
SELECT {_LINEAGE}, email_str, email_domain,
       regexp_full_match(translate(email_str, '.,*"-_!', ''), '[0-9]+') AS is_numeric_local
FROM split"""
VALID_EMAILS_SQL = _with(_SPLIT) + "SELECT * FROM split WHERE email_domain IS NOT NULL"
STANDARD_EMAILS_SQL = _with(_SPLIT) + f"""
SELECT {_LINEAGE}, email_id, {_email_clean("email_str")} AS std_email_str,
       {_email_clean("email_domain")} AS std_email_domain,
       {_email_clean("email_str")} || '@' || {_email_clean("email_domain")} AS std_email_id
FROM split WHERE email_domain IS NOT NULL"""

# --- de-duplication and suppression --------------------------------------------------------

DEDUPED_LOCATIONS_SQL = f"""
SELECT {_LINEAGE}, user_id, orig_addr_lines, a16 AS std_addr_lines16, orig_post_code, std_post_code
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {_KEY}, a16, std_post_code
    ORDER BY dl_filename NULLS FIRST, user_id NULLS FIRST, orig_addr_lines NULLS FIRST,
             orig_post_code NULLS FIRST) AS rn
  FROM (SELECT *, {_upper("trim(orig_addr_lines, ' ')")} AS a16 FROM (
        SELECT {_LINEAGE}, user_id, {_ORIG_ADDR} AS orig_addr_lines, addr_locality_code AS orig_post_code,
               {_STD_POST} AS std_post_code
        FROM locations WHERE trim(addr_locality_code, ' ') <> '')))
WHERE rn = 1"""

DEDUPED_ACCOUNTS_SQL = f"""
SELECT {_LINEAGE}, user_id, title, first_name, last_name, middle_names
FROM (SELECT *, row_number() OVER (
        PARTITION BY {_KEY}, title, first_name, last_name, middle_names
        ORDER BY dl_filename NULLS FIRST, user_id NULLS FIRST) AS rn
      FROM ({SCANNED_ACCOUNTS_SQL}))
WHERE rn = 1"""

DEDUPED_CONTACTS_SQL = f"""
SELECT min(dl_filename) AS dl_filename, dl_line_no, dl_file_prefix, dl_file_timestamp, email_id
FROM ({SCANNED_CONTACTS_SQL}) GROUP BY {_KEY}, email_id"""

_EXCL = """
excl AS (
  SELECT DISTINCT lower(trim(email_address, ' ')) AS email_address
  FROM email_exclusions WHERE email_address IS NOT NULL
)"""

SUPPRESSED_CONTACTS_SQL = _with(_EXCL) + f"""
SELECT * FROM ({DEDUPED_CONTACTS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM excl x WHERE x.email_address = c.email_id)"""

# --- stages after combination ----------------------------------------------------------------

FILLED_IDENTITY_SQL = _ALL + """
SELECT dl_filename, dl_line_no, data_source,
       coalesce(upr_title, 'NoTitle') AS upr_title, coalesce(upr_lname, 'NoLName') AS upr_lname,
       coalesce(upr_fname, 'NoFName') AS upr_fname, coalesce(upr_mname, 'NoMname') AS upr_mname,
       coalesce(std_addr_lines, 'NoAddLn') AS std_addr_lines, coalesce(std_post_code, 'NoZipCd') AS std_post_code,
       coalesce(std_email_id, 'NoEmail') AS std_email_id
FROM combined"""

IDENTITY_KEYS_SQL = f"""
SELECT dl_filename, dl_line_no, data_source,
       upr_title || ';' || upr_lname || ';' || upr_fname || ';' || upr_mname || ';' || std_addr_lines
       || ';' || std_post_code || ';' || std_email_id AS uniq_string_key
FROM ({FILLED_IDENTITY_SQL})"""

TAGGED_RECORDS_SQL = _ALL + """
SELECT *, CAST(1 AS INTEGER) AS match_rule_id, 'STRING EXACT MATCH' AS match_rule_desc FROM combined"""

RESTORED_CUSTOMERS_SQL = _ALL + "SELECT * FROM customers"

# --- group counts --------------------------------------------------------------------------------

_PREP_ALL = _with(_PREPARED_LOCATIONS, _PREPARED_NAMES, _PREPARED_EMAILS)

ADDRESS_GROUPS_SQL = _PREP_ALL + """
SELECT std_post_code, std_addr_lines, count(*) AS row_count FROM prepared_locations GROUP BY ALL"""

NAME_GROUPS_SQL = _PREP_ALL + """
SELECT upr_title, upr_lname, upr_fname, upr_mname, count(*) AS row_count FROM prepared_names GROUP BY ALL"""

EMAIL_GROUPS_SQL = _PREP_ALL + "SELECT DISTINCT std_email_str, std_email_domain FROM prepared_emails"

LOCATION_GROUP_SIZES_SQL = _PREP_ALL + """
SELECT l.*, g.group_size FROM prepared_locations l JOIN (
  SELECT std_post_code, std_addr_lines, count(*) AS group_size FROM prepared_locations GROUP BY ALL) g
  ON l.std_post_code = g.std_post_code AND l.std_addr_lines = g.std_addr_lines"""

NAME_GROUP_SIZES_SQL = _PREP_ALL + """
SELECT n.*, g.group_size FROM prepared_names n JOIN (
  SELECT upr_title, upr_lname, upr_fname, upr_mname, count(*) AS group_size FROM prepared_names GROUP BY ALL) g
  ON n.upr_title IS NOT DISTINCT FROM g.upr_title AND n.upr_lname IS NOT DISTINCT FROM g.upr_lname
 AND n.upr_fname IS NOT DISTINCT FROM g.upr_fname AND n.upr_mname IS NOT DISTINCT FROM g.upr_mname"""

EMAIL_GROUP_SIZES_SQL = _PREP_ALL + """
SELECT e.*, g.group_size FROM prepared_emails e JOIN (
  SELECT std_email_str, std_email_domain, count(*) AS group_size FROM prepared_emails GROUP BY ALL) g
  ON e.std_email_str = g.std_email_str AND e.std_email_domain = g.std_email_domain"""

# --- phonetic keys --------------------------------------------------------------------------------


def _codex(x: str) -> str:
    s1 = f"replace(upper({x}), ' ', '')"
    collapsed = (f"array_to_string(list_filter(str_split({s1}, ''), "
                 f"lambda ch, i: i = 1 OR ch <> str_split({s1}, '')[i - 1]), '')")
    return (f"(SELECT CASE WHEN length(v) > 6 THEN left(v, 3) || right(v, 3) ELSE v END FROM ("
            f"SELECT left(c, 1) || regexp_replace(substr(c, 2), '[AEIOU]', '', 'g') AS v FROM ("
            f"SELECT {collapsed} AS c)))")


_KEYED = f"""
keyed AS (
  SELECT *, {_codex("name_str")} AS name_str_mri
  FROM (SELECT *, concat_ws('', upr_title, upr_fname, upr_lname, upr_mname) AS name_str FROM prepared_names)
)"""

_KEYED_ALL = _with(_PREPARED_LOCATIONS, _PREPARED_NAMES, _KEYED)

PHONETIC_KEYS_SQL = _KEYED_ALL + "SELECT * FROM keyed"
PHONETIC_GROUPS_SQL = _KEYED_ALL + "SELECT name_str_mri, count(*) AS row_count FROM keyed GROUP BY ALL"
PHONETIC_GROUP_SIZES_SQL = _KEYED_ALL + """
SELECT k.upr_title, k.upr_lname, k.upr_fname, k.upr_mname, k.std_addr_lines, k.std_post_code, k.user_id,
       k.title, k.last_name, k.first_name, k.middle_names, k.name_str_mri, k.orig_addr_lines,
       k.orig_post_code, k.dl_filename, k.dl_file_timestamp, k.dl_file_prefix, k.dl_line_no, g.group_size
FROM keyed k JOIN (SELECT name_str_mri, count(*) AS group_size FROM keyed GROUP BY ALL) g
  ON k.name_str_mri = g.name_str_mri"""
PHONETIC_COLLISIONS_SQL = _KEYED_ALL + """
SELECT name_str_mri, count(DISTINCT row(upr_title, upr_fname, upr_lname, upr_mname)) AS distinct_names,
       count(*) AS row_count, min(name_str) AS example_name
FROM keyed GROUP BY name_str_mri
HAVING count(DISTINCT row(upr_title, upr_fname, upr_lname, upr_mname)) >= 2"""

# --- reports over a resolution ---------------------------------------------------------------

def _pick(cols: str, rows_name: str) -> str:
    # The spelling on most rows, then in the latest file name, then the greatest (NULL smallest).
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols.split(", "))
    return f"""(
  SELECT customer_id, {cols}, {rows_name} FROM (
    SELECT customer_id, {cols}, sum(n) AS {rows_name}, max(latest) AS latest,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY sum(n) DESC, max(latest) DESC NULLS LAST, {order}) AS rn
    FROM spellings GROUP BY customer_id, {cols})
  WHERE rn = 1)"""


SURVIVORSHIP_SQL = _ALL + f""",
spellings AS (
  SELECT customer_id, orig_title, orig_fname, orig_lname, orig_mnames, orig_addr_lines, orig_post_code,
         orig_email_id, count(*) AS n, max(regexp_extract(dl_filename, '[0-9]{{14}}')) AS latest
  FROM details GROUP BY ALL
)
SELECT nm.customer_id, orig_title, orig_fname, orig_lname, orig_mnames, name_rows,
       orig_addr_lines, orig_post_code, address_rows, orig_email_id, email_rows
FROM {_pick("orig_title, orig_fname, orig_lname, orig_mnames", "name_rows")} nm
JOIN {_pick("orig_addr_lines, orig_post_code", "address_rows")} ad USING (customer_id)
JOIN {_pick("orig_email_id", "email_rows")} em USING (customer_id)"""

RECORDS_PER_CUSTOMER_SQL = _ALL + """
SELECT customer_id, count(*) AS detail_rows,
       count(DISTINCT row(data_source, dl_filename, dl_line_no)) AS source_lines
FROM details GROUP BY customer_id"""

MULTI_CUSTOMER_RECORDS_SQL = _ALL + """
SELECT data_source, dl_filename, dl_line_no, count(DISTINCT customer_id) AS customer_count,
       count(*) AS detail_rows
FROM details GROUP BY data_source, dl_filename, dl_line_no HAVING count(DISTINCT customer_id) >= 2"""

ORIGINAL_VARIANTS_SQL = _ALL + """
SELECT customer_id,
       count(DISTINCT row(orig_title, orig_fname, orig_lname, orig_mnames)) AS name_variants,
       count(DISTINCT row(orig_addr_lines, orig_post_code)) AS address_variants,
       count(DISTINCT row(orig_email_id)) AS email_variants
FROM details GROUP BY customer_id"""

SHARED_EMAILS_SQL = _ALL + """
SELECT c.std_email_id, count(*) AS customer_count, CAST(sum(d.n) AS BIGINT) AS detail_rows
FROM customers c JOIN (SELECT customer_id, count(*) AS n FROM details GROUP BY customer_id) d
  ON c.customer_id = d.customer_id
WHERE c.std_email_id <> ''
GROUP BY c.std_email_id HAVING count(*) >= 2"""

EMAIL_ONLY_CUSTOMERS_SQL = _ALL + """
SELECT c.customer_id, c.std_email_id, d.n AS detail_rows
FROM customers c JOIN (SELECT customer_id, count(*) AS n FROM details GROUP BY customer_id) d
  ON c.customer_id = d.customer_id
WHERE c.std_title IS NULL AND c.std_fname IS NULL AND c.std_lname IS NULL AND c.std_mnames IS NULL
  AND c.std_addr_lines IS NULL AND c.std_post_code IS NULL"""

IDENTITY_KEY_COLLISIONS_SQL = f"""
SELECT uniq_string_key, count(*) AS customer_count, min(customer_id) AS min_customer_id
FROM ({STAGED_CUSTOMERS_SQL}) GROUP BY uniq_string_key HAVING count(*) >= 2"""

EXCLUDED_EMAILS_SQL = _with(_EXCL) + f"""
SELECT x.email_address, count(*) AS removed_rows
FROM ({DEDUPED_CONTACTS_SQL}) c JOIN excl x ON c.email_id = x.email_address
GROUP BY x.email_address"""

EXCLUSION_EVASIONS_SQL = _with(_PREPARED_EMAILS) + f"""
SELECT {_LINEAGE}, email_id, std_email_str || '@' || std_email_domain AS std_email_id
FROM prepared_emails p
WHERE EXISTS (SELECT 1 FROM excl x WHERE x.email_address = p.std_email_str || '@' || p.std_email_domain)"""

UNMATCHED_NAMES_SQL = _with(_PREPARED_LOCATIONS) + f"""
SELECT * FROM ({DEDUPED_ACCOUNTS_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM prepared_locations l WHERE l.dl_file_prefix = a.dl_file_prefix
                  AND l.dl_file_timestamp = a.dl_file_timestamp AND l.dl_line_no = a.dl_line_no)"""

UNMATCHED_LOCATIONS_SQL = _with(_PREPARED_LOCATIONS) + f"""
SELECT * FROM prepared_locations l
WHERE NOT EXISTS (SELECT 1 FROM ({SCANNED_ACCOUNTS_SQL}) a WHERE l.dl_file_prefix = a.dl_file_prefix
                  AND l.dl_file_timestamp = a.dl_file_timestamp AND l.dl_line_no = a.dl_line_no)"""

# --- source quality ----------------------------------------------------------------------------

REJECTED_ACCOUNTS_SQL = f"""
SELECT * FROM (
  SELECT {_LINEAGE}, user_id, title, first_name, last_name,
         CASE WHEN coalesce(trim(title, ' '), '') = '' THEN 'missing_title'
              WHEN coalesce(trim(first_name, ' '), '') = '' THEN 'missing_first_name'
              WHEN coalesce(trim(last_name, ' '), '') = '' THEN 'missing_last_name' END AS reason
  FROM accounts) WHERE reason IS NOT NULL"""

REJECTED_LOCATIONS_SQL = f"""
SELECT * FROM (
  SELECT {_LINEAGE}, user_id, addr_locality_code,
         CASE WHEN coalesce(trim(addr_locality_code, ' '), '') = '' THEN 'blank_postcode'
              WHEN {_STD_POST} IN ('-', '.', 'NULL') THEN 'placeholder_postcode' END AS reason
  FROM locations) WHERE reason IS NOT NULL"""

REJECTED_CONTACTS_SQL = _with(_EXCL) + f"""
SELECT * FROM (
  SELECT {_LINEAGE}, email_id,
         CASE WHEN email_id IS NULL THEN 'null_email'
              WHEN EXISTS (SELECT 1 FROM excl x WHERE x.email_address = lower(trim(c.email_id, ' '))) THEN 'excluded'
              WHEN NOT contains(lower(trim(email_id, ' ')), '@') THEN 'no_at_sign' END AS reason
  FROM contacts c) WHERE reason IS NOT NULL"""


def _per_source(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in ("accounts", "locations", "contacts"))


INVALID_RECORD_KEYS_SQL = _per_source(
    "SELECT '{t}' AS source_table, " + _LINEAGE + ", dl_loaded_at FROM {t} "
    "WHERE dl_file_prefix IS NULL OR dl_file_timestamp IS NULL OR dl_line_no IS NULL"
)

SOURCE_QUALITY_SQL = _per_source(
    "SELECT '{t}' AS source_table, dl_filename, count(*) AS rows, "
    "count(*) - count(DISTINCT {t}) AS repeated_rows, "
    "count(*) FILTER (WHERE dl_file_prefix IS NULL OR dl_file_timestamp IS NULL OR dl_line_no IS NULL) "
    "AS null_key_rows, count(DISTINCT dl_line_no) AS distinct_lines FROM {t} GROUP BY dl_filename"
)

DUPLICATE_DELIVERIES_SQL = _per_source(
    "SELECT '{t}' AS source_table, " + _KEY + ", count(DISTINCT dl_filename) AS file_count, "
    "count(*) AS rows FROM {t} "
    "WHERE dl_file_prefix IS NOT NULL AND dl_file_timestamp IS NOT NULL AND dl_line_no IS NOT NULL "
    "GROUP BY " + _KEY + " HAVING count(DISTINCT dl_filename) >= 2"
)

# --- snapshots ------------------------------------------------------------------------------------

_MASTER_COLS = ("customer_id, std_title, std_fname, std_lname, std_mnames, std_addr_lines, std_post_code, "
                "std_email_id, mobile_no, daytime_phone, evening_phone, active_ind, insert_dttm, modified_dttm, "
                "job_id, job_run_id, record_date")
_ID7 = "std_title, std_lname, std_fname, std_mnames, std_addr_lines, std_post_code, std_email_id"
_ID7_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _ID7.split(", "))
_ID7_MATCH = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _ID7.split(", "))
_ID7_COALESCE = ", ".join(f"coalesce(a.{c}, b.{c}) AS {c}" for c in _ID7.split(", "))

LATEST_SNAPSHOT_SQL = f"""
SELECT {_MASTER_COLS} FROM customer_history
WHERE record_date = (SELECT max(record_date) FROM customer_history)"""

SNAPSHOT_CHANGES_SQL = f"""
WITH a AS (SELECT {_ID7}, min(customer_id) AS id_a FROM customer_history
           WHERE record_date = '2025-06-30' GROUP BY ALL),
     b AS (SELECT {_ID7}, min(customer_id) AS id_b FROM customer_history
           WHERE record_date = '2025-09-30' GROUP BY ALL)
SELECT {_ID7_COALESCE}, a.id_a, b.id_b,
       CASE WHEN a.id_a IS NULL THEN 'added' WHEN b.id_b IS NULL THEN 'removed' ELSE 'kept' END AS change
FROM a FULL OUTER JOIN b ON {_ID7_MATCH}"""

CONTINUED_IDS_SQL = _ALL + f"""
SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_history)
       + row_number() OVER (ORDER BY {_ID7_ORDER}) AS customer_id, {_ID7}
FROM identities"""

UPSERTED_MASTER_SQL = _ALL + f""",
prev AS (SELECT {_ID7}, min(customer_id) AS prev_id FROM customer_history
         WHERE record_date = (SELECT max(record_date) FROM customer_history) GROUP BY ALL),
merged AS (
  SELECT {_ID7_COALESCE}, b.prev_id, a.std_email_id IS NOT NULL AS in_current_run,
         b.prev_id IS NOT NULL AS in_previous
  FROM (SELECT {_ID7} FROM customers) a FULL OUTER JOIN prev b ON {_ID7_MATCH})
SELECT prev_id AS customer_id, {_ID7}, in_current_run, in_previous FROM merged WHERE prev_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_history)
       + row_number() OVER (ORDER BY {_ID7_ORDER}) AS customer_id, {_ID7}, in_current_run, in_previous
FROM merged WHERE prev_id IS NULL"""

# --- publication ---------------------------------------------------------------------------------


def _audit(run_ts: str, job_id: int, job_run_id: int) -> str:
    return (f"TIMESTAMPTZ '{run_ts}+00' AS insert_dttm, TIMESTAMPTZ '{run_ts}+00' AS modified_dttm, "
            f"CAST({job_id} AS BIGINT) AS job_id, CAST({job_run_id} AS BIGINT) AS job_run_id, "
            f"'{run_ts[:10]}' AS record_date")


def published_customers_sql(run_ts: str = "2024-01-03 00:00:00", job_id: int = 1, job_run_id: int = 1) -> str:
    return _ALL + f"""
SELECT customer_id, std_title, std_fname, std_lname, std_mnames, std_addr_lines, std_post_code, std_email_id,
       '' AS mobile_no, '' AS daytime_phone, '' AS evening_phone, 'Y' AS active_ind,
       {_audit(run_ts, job_id, job_run_id)}
FROM customers"""


PUBLISHED_CUSTOMERS_SQL = published_customers_sql()

PUBLISHED_DETAILS_SQL = _ALL + f"""
SELECT customer_id, orig_title, orig_fname, orig_lname, orig_mnames, orig_addr_lines, orig_post_code,
       orig_email_id, '' AS mobile_no, '' AS daytime_phone, '' AS evening_phone, data_source,
       '' AS name_str_mri, dl_filename, dl_line_no, match_rule_id, match_rule_desc,
       {_audit("2024-01-03 00:00:00", 1, 1)}
FROM details"""

STAGE_BY_DAY_SQL = _ALL + """
SELECT *, CAST(2024 AS INTEGER) AS dl_year, CAST(1 AS INTEGER) AS dl_month, CAST(3 AS INTEGER) AS dl_day
FROM details"""

RERUN_MASTER_SQL = f"""
SELECT {_MASTER_COLS} FROM customer_history WHERE record_date <> '2025-09-30'
UNION ALL
SELECT * FROM ({published_customers_sql("2025-09-30 03:00:00", 1, 2)})"""
