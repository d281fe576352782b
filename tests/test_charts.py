import pytest

from tabulon.plans import charts as jobs
from tests.conftest import check_against_sql, duck

CASES = [
    ("chart_histogram", jobs.chart_histogram, jobs.HISTOGRAM_MEDIAN_INCOME_SQL),
    ("chart_bar_count", jobs.chart_bar_count, jobs.BAR_COUNT_MEMBERSHIP_SQL),
    ("chart_bar_mean", jobs.chart_bar_mean, jobs.BAR_MEAN_INCOME_BY_MEMBERSHIP_SQL),
    ("chart_pie_share", jobs.chart_pie_share, jobs.PIE_AREA_SHARE_SQL),
    ("chart_box", jobs.chart_box, jobs.BOX_SUBJECTS_SQL),
    ("chart_box_outliers", jobs.chart_box_outliers, jobs.BOX_SUBJECT_OUTLIERS_SQL),
    ("chart_scatter", jobs.chart_scatter, jobs.SCATTER_INCOME_VALUE_SQL),
    ("chart_scatter_color", jobs.chart_scatter_color, jobs.SCATTER_COLOR_SHOPPERS_SQL),
    ("chart_line", jobs.chart_line, jobs.LINE_STUDY_HOURS_TOTAL_SQL),
    ("chart_scatter_matrix", jobs.chart_scatter_matrix, jobs.SCATTER_MATRIX_SUBJECTS_SQL),
    ("chart_series_sizes", jobs.chart_series_sizes, jobs.SERIES_SIZES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_chart_matches_sql(spark, sf_dir, name, job, sql):
    check_against_sql(job(spark, sf_dir), duck(sf_dir), sql)
