"""DuckDB SQL equivalent of the ``model_input`` plan."""

from panelprep.functions.parsing_sql import sector
from panelprep.plans.features_sql import LATEST_PROJECTS
from panelprep.plans.projects_sql import TYPED_PROJECTS

MODEL_INPUT_EXPORT = f"""
WITH winners AS (
    SELECT row_no, if(row_no % 5 = 0, 'test', 'train') AS split, target, t.amount, t.year, vvp, population
    FROM ({LATEST_PROJECTS}) JOIN ({TYPED_PROJECTS}) t USING (row_no)
), categories AS (
    SELECT row_no, 'lendinginstr=' || lendinginstr AS category FROM projects
    UNION SELECT row_no, 'sector1=' || {sector("sector1")} FROM projects
    UNION SELECT row_no, 'theme1=' || {sector("theme1")} FROM projects
    UNION SELECT row_no, 'sector=' || unnest(string_split(sector, ';')) FROM projects
    UNION SELECT row_no, 'mjsector=' || unnest(string_split(mjsector, ';')) FROM projects
), vocabulary AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS position
    FROM categories JOIN winners USING (row_no)
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY category
), encoded AS (
    SELECT row_no, coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS indices,
        (count(category) - count(position))::INTEGER AS unseen
    FROM categories LEFT JOIN vocabulary USING (category)
    GROUP BY row_no
)
SELECT winners.*, (SELECT count(*) FROM vocabulary)::INTEGER AS size, indices, unseen
FROM winners JOIN encoded USING (row_no)
"""
