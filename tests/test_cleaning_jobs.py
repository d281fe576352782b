import pytest

from tabulon.plans import cleaning as jobs
from tests.conftest import check_against_sql, duck

CASES = [
    ("fill_missing_mean", jobs.fill_missing_mean, jobs.FILL_MEAN_SHOPPERS_SQL),
    ("fill_missing_median", jobs.fill_missing_median, jobs.FILL_MEDIAN_SHOPPERS_SQL),
    ("fill_missing_mode", jobs.fill_missing_mode, jobs.FILL_MODE_SHOPPERS_SQL),
    ("drop_missing_rows", jobs.drop_missing_rows, jobs.DROP_MISSING_SHOPPERS_SQL),
    ("remove_outliers_iqr", jobs.remove_outliers_iqr, jobs.IQR_FILTER_SHOPPERS_SQL),
    ("remove_outliers_zscore", jobs.remove_outliers_zscore, jobs.ZSCORE_FILTER_SHOPPERS_SQL),
    ("drop_duplicate_rows", jobs.drop_duplicate_rows, jobs.DISTINCT_SHOPPERS_SQL),
    ("clean_dataset", jobs.clean_dataset, jobs.CLEANED_SHOPPERS_SQL),
    ("missing_value_report", jobs.missing_value_report, jobs.MISSING_REPORT_SHOPPERS_SQL),
    ("outlier_removal_report", jobs.outlier_removal_report, jobs.OUTLIER_REPORT_SHOPPERS_SQL),
    ("drop_missing_subset", jobs.drop_missing_subset, jobs.AGE_INCOME_PAIRS_SQL),
    ("student_class_means_after_fill", jobs.student_class_means_after_fill, jobs.CLASS_SUBJECT_MEANS_AFTER_FILL_SQL),
    ("membership_share_after_dedup", jobs.membership_share_after_dedup, jobs.MEMBERSHIP_SHARE_AFTER_DEDUP_SQL),
    ("housing_outlier_profile", jobs.housing_outlier_profile, jobs.HOUSING_OUTLIER_PROFILE_SQL),
    ("student_outlier_screen", jobs.student_outlier_screen, jobs.STUDENT_OUTLIER_SCREEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_job_matches_sql(spark, name, job, sql, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(job(spark, d), duck(d), sql)
