-- uses: collisions_clean
WITH noted AS (
    SELECT concat(police_force, '/', collision_year) AS scope, * FROM collisions_clean WHERE narrative IS NOT NULL
), sentences AS (
    SELECT
        scope,
        source_row,
        trim(unnest(regexp_extract_all(narrative, '(?s).*?(?:[.!?] |$)')), ' ') AS sentence
    FROM noted
), words AS (
    SELECT DISTINCT *, lower(unnest(regexp_extract_all(sentence, '\pL+'))) AS word FROM sentences
), weights AS (
    SELECT scope, word, count(DISTINCT source_row) AS weight FROM words GROUP BY ALL
), open_1 AS (
    SELECT DISTINCT scope, sentence, word, weight FROM words JOIN weights USING (scope, word)
), pick_1 AS (
    SELECT DISTINCT ON (scope) scope, sentence, sum(weight) AS gain FROM open_1 GROUP BY ALL ORDER BY gain DESC, sentence
), open_2 AS (
    FROM open_1 ANTI JOIN (FROM open_1 JOIN pick_1 USING (scope, sentence)) USING (scope, word)
), pick_2 AS (
    SELECT DISTINCT ON (scope) scope, sentence, sum(weight) AS gain FROM open_2 GROUP BY ALL ORDER BY gain DESC, sentence
), open_3 AS (
    FROM open_2 ANTI JOIN (FROM open_2 JOIN pick_2 USING (scope, sentence)) USING (scope, word)
), pick_3 AS (
    SELECT DISTINCT ON (scope) scope, sentence, sum(weight) AS gain FROM open_3 GROUP BY ALL ORDER BY gain DESC, sentence
), picks AS (
    SELECT 1::BIGINT AS position, * FROM pick_1 UNION ALL SELECT 2, * FROM pick_2 UNION ALL SELECT 3, * FROM pick_3
)
SELECT
    police_force,
    collision_year,
    position,
    sentence,
    notes,
    sum(gain) OVER (PARTITION BY scope ORDER BY position) / all_weight AS coverage
FROM picks
JOIN (SELECT scope, police_force, collision_year, count(*) AS notes FROM noted GROUP BY ALL) USING (scope)
JOIN (SELECT scope, sum(weight) AS all_weight FROM weights GROUP BY ALL) USING (scope)
