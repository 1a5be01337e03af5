-- uses: updates_nulled
WITH instants AS (
    SELECT collision_index, update_id, changed_at, {
        'withdrawn': withdrawn,
        'collision_severity': if(withdrawn, NULL, collision_severity),
        'number_of_casualties': if(withdrawn, NULL, number_of_casualties)
    } AS state
    FROM updates_nulled
    QUALIFY update_id = max(update_id) OVER (PARTITION BY collision_index, changed_at)
), openings AS (
    FROM instants QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY collision_index ORDER BY changed_at)
)
SELECT
    collision_index,
    row_number() OVER in_time AS version_no,
    update_id,
    state.*,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY collision_index ORDER BY changed_at)
