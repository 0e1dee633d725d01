"""Reference SQL (DuckDB dialect) for the vendor-file ingest jobs."""

# Header positions (1-based) of the date column and each bar field per file.
HEADERS_CTE = """
hdr AS (
  SELECT file_id, symbol, interval, landed_at, header,
    list_transform(header, lambda h: CASE h WHEN 'Date' THEN 'date' WHEN 'Adj Close' THEN 'adj_close'
      WHEN 'Adj_Close' THEN 'adj_close' WHEN 'Open' THEN 'open' WHEN 'High' THEN 'high' WHEN 'Low' THEN 'low'
      WHEN 'Close' THEN 'close' WHEN 'Volume' THEN 'volume' ELSE h END) AS rn
  FROM vendor_files
),
hl AS (SELECT *, list_transform(rn, lambda h: lower(h)) AS lo, generate_series(1, len(header)) AS ix FROM hdr),
pos AS (
  SELECT file_id, symbol, interval, landed_at, header,
    coalesce(list_filter(ix, lambda i: starts_with(lo[i], 'date'))[1],
             list_filter(ix, lambda i: rn[i] IN ('datetime', 'index', 'time'))[1],
             CASE WHEN starts_with(lo[1], 'date') OR starts_with(lo[1], 'time') THEN 1 END) AS date_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'open')[1], list_filter(ix, lambda i: starts_with(lo[i], 'open_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_open'))[1]) AS open_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'high')[1], list_filter(ix, lambda i: starts_with(lo[i], 'high_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_high'))[1]) AS high_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'low')[1], list_filter(ix, lambda i: starts_with(lo[i], 'low_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_low'))[1]) AS low_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'close')[1], list_filter(ix, lambda i: starts_with(lo[i], 'close_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_close'))[1]) AS close_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'adj_close')[1], list_filter(ix, lambda i: starts_with(lo[i], 'adj_close_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_adj_close'))[1],
             list_filter(ix, lambda i: lo[i] = 'adj close')[1], list_filter(ix, lambda i: starts_with(lo[i], 'adj close_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_adj close'))[1]) AS adj_close_pos,
    coalesce(list_filter(ix, lambda i: lo[i] = 'volume')[1], list_filter(ix, lambda i: starts_with(lo[i], 'volume_'))[1], list_filter(ix, lambda i: ends_with(lo[i], '_volume'))[1]) AS volume_pos
  FROM hl
)"""

RESOLVE_VENDOR_HEADERS = "WITH " + HEADERS_CTE + """
SELECT file_id, CASE WHEN date_pos IS NULL THEN 'no_date_column' ELSE 'ok' END AS status,
  header[date_pos] AS date_col, header[open_pos] AS open_col, header[high_pos] AS high_col, header[low_pos] AS low_col,
  header[close_pos] AS close_col, header[adj_close_pos] AS adj_close_col, header[volume_pos] AS volume_col
FROM pos"""


def _num(cell: str) -> str:
    t = f"trim({cell}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


PARSED_CTE = HEADERS_CTE + f""",
cells AS (SELECT DISTINCT ON (file_id, row_no) file_id, row_no, cells FROM vendor_cells),
raw AS (
  SELECT c.file_id, c.row_no, p.symbol, p.interval,
         trim(c.cells[p.date_pos], ' ') AS dt, c.cells[p.open_pos] AS o, c.cells[p.high_pos] AS h, c.cells[p.low_pos] AS l,
         c.cells[p.close_pos] AS cl, c.cells[p.adj_close_pos] AS ac, c.cells[p.volume_pos] AS v,
         p.close_pos IS NOT NULL AND p.volume_pos IS NOT NULL AS both_cols
  FROM cells c JOIN pos p ON p.file_id = c.file_id WHERE p.date_pos IS NOT NULL
),
parsed AS (
  SELECT file_id, row_no, symbol, interval, both_cols,
    CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
         THEN CAST(CASE WHEN length(dt) > 10 THEN TRY_STRPTIME(replace(dt, 'T', ' '), '%Y-%m-%d %H:%M:%S')
                        ELSE TRY_STRPTIME(dt, '%Y-%m-%d') END AS TIMESTAMP) END AS bar_time,
    {_num('o')} AS open, {_num('h')} AS high, {_num('l')} AS low, {_num('cl')} AS close,
    {_num('ac')} AS adj_close, {_num('v')} AS volume
  FROM raw
),
valid AS (
  SELECT * FROM parsed
  WHERE bar_time IS NOT NULL AND (NOT both_cols OR (close IS NOT NULL AND volume IS NOT NULL))
),
winner AS (
  SELECT file_id FROM vendor_files
  QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY landed_at DESC, file_id DESC) = 1
)"""

PARSE_VENDOR_CELLS = "WITH " + PARSED_CTE + """
SELECT file_id, row_no, bar_time, open, high, low, close, adj_close, volume FROM parsed"""

INGEST_VENDOR_FILES = "WITH " + PARSED_CTE + """
SELECT symbol, interval, bar_time, open, high, low, close, adj_close, volume
FROM valid WHERE file_id IN (SELECT file_id FROM winner)
QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time ORDER BY row_no DESC) = 1"""

VENDOR_FILE_STATUS = "WITH " + PARSED_CTE + """,
rin AS (SELECT file_id, count(*) AS n FROM cells GROUP BY file_id),
rout AS (SELECT file_id, count(DISTINCT bar_time) AS n FROM valid GROUP BY file_id),
st AS (
  SELECT p.file_id, p.symbol, p.interval,
    CASE WHEN p.date_pos IS NULL THEN 'no_date_column' WHEN coalesce(rin.n, 0) = 0 THEN 'empty'
         WHEN coalesce(rout.n, 0) = 0 THEN 'no_valid_rows' ELSE 'ok' END AS status,
    coalesce(rin.n, 0) AS rows_in, coalesce(rout.n, 0) AS rows_out
  FROM pos p LEFT JOIN rin USING (file_id) LEFT JOIN rout USING (file_id)
)
SELECT file_id, symbol, interval, status, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(CASE WHEN status = 'ok' THEN rows_out ELSE 0 END AS BIGINT) AS rows_out,
       file_id NOT IN (SELECT file_id FROM winner) AS superseded
FROM st"""
