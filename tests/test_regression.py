"""Line parsing, gradient descent against the closed-form rule, predictions and storage."""

import math

import numpy as np
import pytest
from halyard.operators import points as pt

# Made-up lines for the test: y = 2 x1 + 3 x2 with odd variants.
LINES = [
    (1, "a", "f", 1, "2,1 0"),
    (2, "a", "f", 2, "3,0 1"),
    (3, "a", "f", 3, "5,1 1"),
    (4, "a", "f", 4, "7,2 1 "),
    (5, "a", "f", 5, "7 2 1"),
    (6, "a", "f", 6, "n/a,1 1"),
    (7, "a", "f", 7, "1,1  1"),
    (8, "a", "f", 8, "1,1 1 1"),
    (9, "a", "f", 9, "1,1e999 1"),
    (10, "a", "f", 10, ""),
    (11, "a", "f", 11, " 4 ,1 1,ignored"),
    (11, "a", "f", 11, " 4 ,1 1,ignored"),
    (12, "a", "f", 12, "1,"),
    (13, "b", "f", 1, "1.5,.5"),
]


def _classified(spark):
    df = spark.createDataFrame(LINES, "line_id long, dataset string, file_name string, line_no int, line string")
    return df, pt.classify_lines(df)


def test_reasons(spark):
    _, c = _classified(spark)
    reasons = {r.line_id: r.reason for r in c.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "no_comma", 6: "bad_label", 7: "bad_feature",
                       8: "width", 9: "bad_feature", 10: "no_comma", 11: None, 12: "bad_feature", 13: None}
    pts = {r.line_id: (r.label, list(r.features)) for r in pt.valid_points(c).collect()}
    assert pts[11] == (4.0, [1.0, 1.0]) and pts[13] == (1.5, [0.5])


def test_quality_summary_law(spark):
    raw, c = _classified(spark)
    for r in pt.quality_summary(raw, c).collect():
        assert r.n_valid + r.n_no_comma + r.n_bad_label + r.n_bad_feature + r.n_width == r.n_lines
    a = [r for r in pt.quality_summary(raw, c).collect() if r.dataset == "a"][0]
    assert a.width == 2 and a.n_repeats == 1


def _closed_form_fit(x, y, max_iter, step, tol=0.001):
    w = np.zeros(x.shape[1])
    t_run = 0
    for t in range(1, max_iter + 1):
        g = ((x @ w - y)[:, None] * x).mean(axis=0)
        new = w - step / math.sqrt(t) * g
        t_run = t
        done = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w, t_run


def test_numbers_are_read_once_to_count_fields(spark, capsys):
    lines = spark.createDataFrame([(1, "a", "f", 1, "1.5,2 3")], "line_id long, dataset string, file_name string, line_no int, line string")
    pt.checked_rows(lines).where("_fail is null").select("dataset", "n_fields").explain()
    # Once for the label, and once for the features.
    assert capsys.readouterr().out.count("[eE]") == 2
