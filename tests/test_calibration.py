import numpy as np
import pyarrow as pa
import pytest

from tests.support import run_sql
from tonescale.execution import materialize
from tonescale.operators.calibration import fit_calibration
from tonescale.plans.evaluation import score_calibration


def fit_reference_calibration(labels, margins):
    """Fit Platt scaling on unaggregated rows with damped Newton steps.

    Return the slope, the probability at margin 0 and the loss.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    center = np.median(margins)
    scale = np.ptp(margins)
    design = np.column_stack([(margins - center) / scale, np.ones(len(margins))])

    def loss(coefficients):
        logit = design @ coefficients
        return np.mean(np.logaddexp(0, logit) - target * logit)

    params = np.zeros(2)
    for _ in range(80):
        p = np.exp(-np.logaddexp(0, -design @ params))
        step = np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (target - p)
        )
        params = min(
            (params + step_size * step for step_size in (1, 0.3, 0.01)), key=loss
        )
    slope = params[0] / scale
    return slope, np.exp(-np.logaddexp(0, slope * center - params[1])), loss(params)


@pytest.mark.parametrize("data", ["typical_data", "odd_data"])
def test_calibration_of_logged_runs_matches_reference_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT run_id, list(label) AS labels, list(raw_pos - raw_neg) AS margins
        FROM scored_reviews WHERE label + raw_pos + raw_neg IS NOT NULL GROUP BY run_id
        HAVING count(DISTINCT label) = 2 AND count(DISTINCT raw_pos - raw_neg) > 1"""
    runs = run_sql(sql, data_dir).to_pylist()
    fits = {row.run_id: row[1:] for row in score_calibration(spark, data_dir).collect()}
    assert set(fits) == {run["run_id"] for run in runs}
    for run in runs:
        expected = fit_reference_calibration(
            np.array(run["labels"]), np.array(run["margins"])
        )
        assert fits[run["run_id"]] == pytest.approx(
            (len(run["labels"]), *expected), rel=1e-4, abs=0
        )


def test_calibration_matches_reference_for_hard_to_bin_margins(spark):
    rng = np.random.default_rng(2)
    labels = rng.binomial(1, 0.4, 30_000)
    noisy_margins = rng.normal(labels, 1)
    cases = {
        "far from zero": 1000 + noisy_margins / 1000,
        "separable": 5 + np.abs(noisy_margins) * (2 * labels - 1),
        "heavy tails": noisy_margins * np.exp(rng.normal(0, 3, len(labels))),
        "uninformative": rng.normal(0, 1, len(labels)),
        "inverted and tiny": -1e-200 * noisy_margins,
    }
    table = pa.concat_tables(
        pa.table({"case": [name] * len(labels), "label": labels, "margin": margins})
        for name, margins in cases.items()
    )
    fits = fit_calibration(
        materialize(spark.createDataFrame(table), "margins"), ["case"]
    ).collect()
    assert len(fits) == len(cases)
    for name, _, *fit in fits:
        assert fit == pytest.approx(
            fit_reference_calibration(labels, cases[name]), rel=1e-3, abs=0
        ), name


def test_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("tonescale.operators.calibration._MAX_NEWTON_STEPS", 1)
    margins = spark.range(50).selectExpr(
        "1 AS run_id", "int(id > 20) AS label", "double(id) AS margin"
    )
    with pytest.raises(Exception, match="did not converge"):
        fit_calibration(margins, ["run_id"])
