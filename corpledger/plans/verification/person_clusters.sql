-- uses: active_roles
WITH RECURSIVE roles AS (
    SELECT *, row_number() OVER (ORDER BY role_kind DESC, role_id) AS place,
           array_to_string(list_sort([
               word FOR word IN regexp_extract_all(lower(nfc_normalize(full_name)), '\pL+')
               IF word NOT IN ('mr', 'mrs', 'ms', 'mx', 'dr')]), ' ') AS name_key
    FROM active_roles WHERE must_verify
), marks AS (
    SELECT place, unnest(['role ' || place, 'person ' || person_id,
                          nullif(name_key, '') || '/' || birth_year || '/' || birth_month]) AS mark
    FROM roles
), reached(place, mark) AS (
    SELECT * FROM marks WHERE mark IS NOT NULL
    UNION
    SELECT reached.place, other FROM reached
    JOIN (SELECT DISTINCT a.mark, b.mark AS other FROM marks a JOIN marks b USING (place)
          WHERE b.mark NOT LIKE 'role %') USING (mark)
), clusters AS (
    SELECT marks.place, min(reached.place) AS head FROM marks JOIN reached USING (mark) GROUP BY 1
)
SELECT r.role_kind, r.role_id, h.role_kind AS cluster_kind, h.role_id AS cluster_id,
       count(*) OVER (PARTITION BY head) AS cluster_size,
       count(*) FILTER (r.status = 'verified') OVER (PARTITION BY head) > (r.status = 'verified')::INT
           AS verified_elsewhere
FROM roles r JOIN clusters USING (place) JOIN roles h ON h.place = head
