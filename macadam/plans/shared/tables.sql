-- The stored tables with ids and coordinates read, and copies and outdated revisions removed.
node_rows AS (
  SELECT try_cast(regexp_extract(node_id, '^-?[0-9]+$') AS BIGINT) AS node_id,
         try_cast(regexp_extract(lat, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
         try_cast(regexp_extract(lon, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lon,
         lon || ' ' || lat AS point_text, revision, edited_at, editor_id, change_id, change_kind
  FROM (FROM map_nodes UNION ALL BY NAME FROM map_changes)),
way_rows AS (
  SELECT way_id, coalesce([try_cast(regexp_extract(r, '^-?[0-9]+$') AS BIGINT) FOR r IN refs], []) AS refs,
         coalesce(tags, []) AS tags, revision, edited_at, change_id, change_kind,
         coalesce(len([t FOR t IN tags IF t.k = 'highway']) > 0, false) AS is_road,
         coalesce(len([t FOR t IN tags IF t.k = 'oneway' AND t.v = 'yes']) > 0, false) AS one_way
  FROM (FROM map_ways UNION ALL BY NAME FROM map_changes)
  WHERE way_id IS NOT NULL),
nodes AS (
  SELECT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located
  FROM node_rows WHERE node_id IS NOT NULL AND change_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY revision DESC) = 1),
ways AS (
  FROM way_rows WHERE change_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY revision DESC) = 1),
edited_nodes AS (
  FROM node_rows WHERE node_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY revision DESC, change_id DESC NULLS FIRST) = 1
      AND change_kind IS DISTINCT FROM 'delete'),
edited_ways AS (
  FROM way_rows
  QUALIFY row_number() OVER (PARTITION BY way_id ORDER BY revision DESC, change_id DESC NULLS FIRST) = 1
      AND change_kind IS DISTINCT FROM 'delete'),
requests AS (
  SELECT DISTINCT request_id, account_id,
         try_cast(regexp_extract(string_split(request_line, ' ')[1], '^-?[0-9]+$') AS BIGINT) AS source,
         try_cast(regexp_extract(string_split(request_line, ' ')[2], '^-?[0-9]+$') AS BIGINT) AS target,
         make_timestamp(epoch_us(requested_at)) AS requested_at, make_timestamp(epoch_us(received_at)) AS received_at
  FROM request_log),
sites AS (SELECT * REPLACE (try_cast(regexp_extract(node_id, '^-?[0-9]+$') AS BIGINT) AS node_id) FROM depots),
marks AS (SELECT * REPLACE (try_cast(regexp_extract(node_id, '^-?[0-9]+$') AS BIGINT) AS node_id) FROM landmarks),
readings AS (
  SELECT DISTINCT reading_id, way_id, speed_kmh, make_timestamp(epoch_us(observed_at)) AS observed_at
  FROM speed_readings WHERE speed_kmh BETWEEN 1 AND 200),
points AS (SELECT DISTINCT *, coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located FROM gps_points)
