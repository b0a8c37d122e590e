"""End-to-end tests that each study passes the right rows to its operators. Operator tests cover numerical accuracy."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tallyworks.plans.instrument import queries as instrument
from tallyworks.plans.instrument import study as instrument_study
from tallyworks.plans.instrument.design import INSTRUMENT
from tallyworks.plans.instrument.exports import build_export_schema, import_cohorts
from tallyworks.plans.ratings import queries as ratings
from tallyworks.plans.ratings import study as rating_study
from tallyworks.plans.results import combine_results
from tallyworks.plans.students import queries as students
from tallyworks.plans.students import study as student_study
from tallyworks.plans.students.analysis import MOOD_MODEL
from tallyworks.plans.students.export import preview_responses, read_export
from tallyworks.sources.delimited import write_delimited
from tallyworks.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    add_table_file,
    collect_by_key,
    sample_folder,
)


@pytest.fixture(scope="module")
def responses(awkward_folder) -> pd.DataFrame:
    return pd.read_parquet(f"{awkward_folder}/survey_responses.parquet")


@pytest.fixture(scope="module")
def validation(spark, awkward_folder, tmp_path_factory):
    """Run the validation study and return its long-format results and output directory."""
    output_dir = tmp_path_factory.mktemp("validation")
    return (
        instrument.scale_validation_study(spark, awkward_folder, str(output_dir)),
        output_dir,
    )


def collect_study_values(study_df) -> dict:
    return {
        key: row.value
        for key, row in collect_by_key(
            study_df, "section", "subject", "statistic"
        ).items()
    }


def assert_study_matches_sections(spark, study_df, queries, keys, folder):
    """Assert that the study results match those of each section query run separately."""
    expected_df = combine_results(
        {name: getattr(queries, name)(spark, folder) for name in keys}, keys
    )
    assert_same_rows(study_df.where(study_df.section.isin(*keys)), expected_df)


def test_regression_study(spark, awkward_folder, tmp_path):
    scores_df = read_table(spark, awkward_folder, "student_scores")
    export_path = str(tmp_path / "export")
    write_delimited(scores_df, export_path)
    first_ids = sorted(
        row.response_id for row in scores_df.select("response_id").collect()
    )[:6]
    assert [
        row.response_id
        for row in preview_responses(read_export(spark, export_path)).collect()
    ] == first_ids

    study_df = student_study.run_regression_study(
        spark, export_path, str(tmp_path / "results")
    )
    keys = {
        name: key
        for name, key in student_study.SECTION_KEYS.items()
        if name != "student_outliers"
    }
    assert_study_matches_sections(spark, study_df, students, keys, awkward_folder)
    outliers = pd.read_parquet(tmp_path / "results" / "student_outliers")
    assert (
        collect_study_values(study_df)["student_outliers", "credits", "count"]
        == sum(outliers.variable == "credits")
        > 0
    )
    assert ("regression_fit", "", "r_squared") in collect_study_values(study_df)


def test_regression_fits_least_squares_per_campus(spark, awkward_folder):
    fitted = collect_by_key(
        students.regression_by_campus(spark, awkward_folder), "campus", "term"
    )
    scores = pd.read_parquet(f"{awkward_folder}/student_scores.parquet").dropna(
        subset=MOOD_MODEL.columns
    )
    expected = {}
    for campus, rows in scores.groupby("campus", dropna=False):
        design_matrix = np.c_[
            np.ones(len(rows)), rows.credits, rows.pi_sum, rows.credits * rows.pi_sum
        ]
        estimates, _, rank, _ = np.linalg.lstsq(design_matrix, rows.phq9_sum)
        if rank == 4 and len(rows) > 4:
            campus_key = None if pd.isna(campus) else campus
            expected |= {
                (campus_key, term): estimate
                for term, estimate in zip(MOOD_MODEL.terms, estimates)
            }
    assert {key: row.estimate for key, row in fitted.items()} == pytest.approx(expected)


def test_unbalanced_models_use_every_rating(spark, awkward_folder):
    is_rated = (
        pd.read_parquet(f"{awkward_folder}/rating_trials.parquet")
        .set_index("participant")
        .notna()
    )
    fits = sorted(
        ratings.mixed_model_unbalanced(spark, awkward_folder).collect(),
        key=lambda fit: fit.df,
    )
    assert {(fit.participants, fit.n) for fit in fits} == {
        (is_rated.any(axis=1).sum(), is_rated.sum().sum())
    }
    assert [fit.log_lik for fit in fits] == sorted(fit.log_lik for fit in fits)


def test_repeated_measures_study(spark, awkward_folder, tmp_path, caplog):
    trials = pd.read_parquet(f"{awkward_folder}/rating_trials.parquet")
    trials.astype("Int64").to_csv(
        tmp_path / "export.dat", sep="\t", na_rep="NA", index=False
    )
    with caplog.at_level(logging.INFO, "tallyworks"):
        study_df = rating_study.run_repeated_measures_study(
            spark, str(tmp_path / "export.dat"), str(tmp_path / "results")
        )
    assert (
        f"leave out {len(trials) - len(trials.dropna())} of {len(trials)}"
        in caplog.text
    )
    assert collect_study_values(study_df)[
        "ratings_summary", "2 Pints/Dim", "mean"
    ] == pytest.approx(trials.dim_2.mean())
    assert_study_matches_sections(
        spark, study_df, ratings, rating_study.SECTION_KEYS, awkward_folder
    )


def test_validation_study_combines_and_writes_sections(
    spark, awkward_folder, validation
):
    study_df, output_dir = validation
    assert_study_matches_sections(
        spark, study_df, instrument, instrument_study.SECTION_KEYS, awkward_folder
    )
    expected_tables = {
        "scale_item_analysis",
        "parallel_analysis",
        "efa_loadings",
        "cfa_estimates",
        "composite_scores",
    }
    assert expected_tables <= {path.name for path in output_dir.iterdir()}


@pytest.mark.parametrize("model", ["established", "exploratory"])
def test_estimates_reproduce_reported_chi_square(
    spark, awkward_folder, responses, validation, model
):
    estimates = (
        getattr(instrument, f"cfa_{model}_estimates")(spark, awkward_folder)
        .where("cohort = 1")
        .toPandas()
    )
    loadings, factor_cov, residuals = (
        estimates[estimates.kind == kind]
        .pivot(index="rhs", columns="lhs", values="estimate")
        .fillna(0)
        for kind in ("loading", "covariance", "residual")
    )
    implied_cov = (
        loadings @ (factor_cov + np.tril(factor_cov, -1).T) @ loadings.T + residuals
    )
    answers = responses[responses.cohort == 1][implied_cov.columns].dropna()
    ratio = np.linalg.solve(implied_cov, np.cov(answers.T, ddof=0))
    chi_square = len(answers) * (
        np.trace(ratio) - np.linalg.slogdet(ratio)[1] - len(ratio)
    )
    assert collect_study_values(validation[0])[
        "cfa_fit", f"1/{model}", "chi_square"
    ] == pytest.approx(chi_square)


def test_parallel_analysis_uses_one_factor_communalities(
    spark, awkward_folder, responses
):
    reduced_corr = (
        responses[responses.cohort == 2][INSTRUMENT[2].items].corr().to_numpy(copy=True)
    )
    for _ in range(200):
        eigenvalues, eigenvectors = np.linalg.eigh(reduced_corr)
        np.fill_diagonal(reduced_corr, eigenvalues[-1] * eigenvectors[:, -1] ** 2)
    rows = sorted(
        instrument.parallel_analysis(spark, awkward_folder)
        .where("cohort = 2")
        .collect()
    )
    assert [row.eigenvalue for row in rows] == pytest.approx(
        eigenvalues[::-1], abs=1e-8
    )


def test_sample_is_selected_per_model(responses, validation):
    results = collect_study_values(validation[0])
    for cohort_id, cohort in INSTRUMENT.items():
        sample = responses[responses.cohort == cohort_id]
        assert results["efa_fit", f"{cohort_id}", "n"] == len(sample)
        for name, model in cohort.models.items():
            assert results["cfa_fit", f"{cohort_id}/{name}", "n"] == len(
                sample[model.items].dropna()
            )
        multigroup_sample = sample[sample.status_group.isin([1, 2])].dropna(
            subset=cohort.models["exploratory"].items
        )
        assert results["cfa_multigroup_fit", f"{cohort_id}/total", "n"] == len(
            multigroup_sample
        )
    assert (
        results["cfa_multigroup_fit", "1/1", "df"],
        results["cfa_multigroup_fit", "1/total", "df"],
    ) == (293, 586)
    assert (
        results["cfa_comparison", "1", "p_value"],
        results["cfa_comparison", "2", "p_value"],
    ) == (None, 0)


def test_treatment_difference_matches_pooled_t_test(
    spark, awkward_folder, responses, validation
):
    sample = responses[responses.cohort == 2]
    untreated, treated = (
        sample[sample.status_group == g][["p1", "p2", "p3"]].dropna().mean(axis=1)
        for g in (1, 2)
    )
    pooled_var = np.average(
        [untreated.var(), treated.var()], weights=[len(untreated) - 1, len(treated) - 1]
    )
    diff = treated.mean() - untreated.mean()
    std_error = np.sqrt(pooled_var * (1 / len(untreated) + 1 / len(treated)))
    results = collect_study_values(validation[0])
    anova_stats = [
        results["composite_anova", "2/f3", name]
        for name in ("difference", "std_error", "f_value")
    ]
    assert anova_stats == pytest.approx([diff, std_error, (diff / std_error) ** 2])
    key_columns = ("cohort", "composite", "status_group")
    contrasts = collect_by_key(
        instrument.composite_group_contrasts(spark, awkward_folder), *key_columns
    )
    assert [contrasts[2, "f3", group].estimate for group in (1, 2)] == pytest.approx(
        [untreated.mean(), diff]
    )


def test_multigroup_indices_are_pooled_across_groups(spark, awkward_folder, validation):
    results = collect_study_values(validation[0])
    for row in instrument.cfa_multigroup_indices(spark, awkward_folder).collect():
        chi_square = sum(
            results["cfa_multigroup_fit", f"{row.cohort}/{group}", "chi_square"]
            for group in (1, 2)
        )
        assert row.rmsea == pytest.approx(
            np.sqrt(2 * (chi_square - row.df) / (row.df * row.n))
        )
        assert (
            row.rmsea_low
            < row.rmsea
            == results["cfa_multigroup_fit", f"{row.cohort}/total", "rmsea"]
            < row.rmsea_high
        )
    stored_df = spark.read.parquet(str(validation[1] / "cfa_multigroup_estimates"))
    assert_same_rows(
        instrument.cfa_multigroup_estimates(spark, awkward_folder), stored_df
    )


def test_bounding_variance_changes_other_estimates(spark):
    rows = collect_by_key(
        instrument.cfa_bounded_estimates(spark, sample_folder("sf0.001")),
        "kind",
        "lhs",
        "rhs",
    )
    assert (
        rows["residual", "s6", "s6"].free_estimate
        < 0
        == rows["residual", "s6", "s6"].bounded_estimate
    )
    assert (
        rows["loading", "f4", "s6"].bounded_estimate
        < rows["loading", "f4", "s6"].free_estimate
    )


def test_factor_scores_are_computed_for_complete_cases(
    spark, awkward_folder, responses, validation
):
    scores = (
        instrument.efa_factor_scores(spark, awkward_folder)
        .where("cohort = 2")
        .toPandas()
    )
    answers = responses[responses.cohort == 2].set_index("respondent_id")[
        INSTRUMENT[2].items
    ]
    loadings = pd.read_parquet(validation[1] / "efa_loadings").query("cohort == 2")
    loading_matrix = loadings.pivot(index="item", columns="factor", values="loading")
    weights = np.linalg.solve(answers.corr(), loading_matrix.loc[answers.columns])
    expected = ((answers - answers.mean()) / answers.std()).dropna() @ weights
    np.testing.assert_allclose(
        scores.sort_values("respondent_id").iloc[:, 2:7],
        expected.sort_index(),
        atol=1e-7,
    )
    assert scores.score_6.isna().all()


def test_discovery_recovers_simulated_factors_and_ignores_noise(spark, tmp_path):
    rng = np.random.default_rng(6)
    for cohort_id, strength in ((1, 1.0), (2, 0.0)):
        traits = {scale: strength * rng.normal(size=1500) for scale in "psn"}
        items = INSTRUMENT[cohort_id].items
        answers = {
            item: (3 + traits[item[0]] + rng.normal(size=1500)).round().clip(1, 5)
            for item in items
        }
        sample = (
            pd.DataFrame(answers)
            .assign(cohort=cohort_id, status_group=rng.integers(1, 3, 1500))
            .astype(int)
        )
        add_table_file(
            tmp_path,
            "survey_responses",
            sample.assign(respondent_id=sample.index * 2 + cohort_id).to_dict(
                "records"
            ),
        )
    results = collect_study_values(
        instrument.scale_discovery_study(
            spark, str(tmp_path), str(tmp_path / "results")
        )
    )
    assert (
        results["efa_fit", "1", "k"] == 3
        and results["cfa_fit", "1/exploratory", "rmsea"] < 0.02
    )
    assert results["cfa_comparison", "1", "chi_square_diff"] == pytest.approx(
        0, abs=1e-5
    )
    assert ("cfa_fit", "2/exploratory", "rmsea") not in results


def test_empty_cohort_has_null_statistics(spark, tmp_path):
    add_table_file(
        tmp_path, "survey_responses", [{"respondent_id": 1, "cohort": 3, "p1": 2}]
    )
    results = collect_study_values(
        instrument.scale_validation_study(spark, str(tmp_path))
    )
    assert (
        results["scale_reliability", "2/s", "k"],
        results["scale_reliability", "2/s", "raw_alpha"],
    ) == (14, None)
    assert (
        results["composite_anova", "1/f8", "n_1"],
        results["cfa_multigroup_fit", "1/total", "rmsea"],
    ) == (0, None)
    discovery_results = collect_study_values(
        instrument.scale_discovery_study(spark, str(tmp_path))
    )
    assert discovery_results["parallel_analysis", "1/1", "eigenvalue"] is None


def test_rejects_items_not_in_cohort_questionnaire():
    with pytest.raises(ValueError, match="s14"):
        replace(INSTRUMENT[1], composites={"f1": ("s1", "s14")})


def test_cohort_exports_are_unioned_by_name(spark, responses, tmp_path):
    export_paths = {
        cohort_id: str(tmp_path / f"cohort_{cohort_id}.csv") for cohort_id in INSTRUMENT
    }
    samples = {
        n: responses[responses.cohort == n][build_export_schema(cohort).names]
        for n, cohort in INSTRUMENT.items()
    }
    for cohort_id, sample in samples.items():
        sample.astype("Int64").to_csv(export_paths[cohort_id], na_rep="NA", index=False)
    screening_rows = collect_by_key(
        import_cohorts(spark, export_paths, str(tmp_path)), "respondent_id"
    )
    combined_df = read_table(spark, str(tmp_path), "survey_responses")
    assert combined_df.count() == len(screening_rows) == sum(map(len, samples.values()))
    for cohort_id, sample in samples.items():
        for respondent_id, group, *answers in sample.itertuples(index=False):
            non_null, row = [
                answer for answer in answers if not np.isnan(answer)
            ], screening_rows[respondent_id]
            num_invalid = sum(not 1 <= answer <= 5 for answer in non_null)
            assert (row.cohort, *row[3:]) == (
                cohort_id,
                len(non_null),
                num_invalid,
                sum(non_null),
                len(non_null) == 30,
                group in (1, 2),
            )
