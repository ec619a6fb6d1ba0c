WITH revisions AS (
  SELECT way_id, revision, make_timestamp(epoch_us(edited_at)) AS valid_from,
         change_kind IS NOT DISTINCT FROM 'delete' AS deleted, is_road AND NOT deleted AS road, one_way
  FROM way_rows
  QUALIFY row_number() OVER (PARTITION BY way_id, revision ORDER BY change_id DESC NULLS FIRST) = 1)
SELECT way_id, revision, valid_from, lead(valid_from) OVER (PARTITION BY way_id ORDER BY revision) AS valid_to,
       deleted, road AS is_road, road AND one_way AS one_way
FROM revisions
QUALIFY bool_or(road) OVER (PARTITION BY way_id)
