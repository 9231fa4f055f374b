"""DuckDB SQL equivalent of ``further_indicators``. The query ranks all years of a series for each project."""

from panelprep.plans.indicator_files_sql import INDICATOR_FILE_LOAD
from panelprep.plans.projects_sql import CLEAN_PROJECTS

LOAD_DOWNLOADED_INDICATORS = f"""
SELECT p.id AS project_id_alt, p.countrycode, p.year, v.indicator_code, v.value, v.year AS source_year
FROM (SELECT * FROM ({CLEAN_PROJECTS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1) p
LEFT JOIN ({INDICATOR_FILE_LOAD}) v ON v.country_code = if(p.year BETWEEN '1960' AND '2017', p.countrycode, NULL)
QUALIFY row_number() OVER (
    PARTITION BY p.id, v.indicator_code ORDER BY v.year > p.year, abs(v.year::INT - try_cast(p.year AS INT))
) = 1
"""
