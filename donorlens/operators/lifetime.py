"""Buy-till-you-die lifetime value: Pareto/NBD on each giver's repeat history.

Model (Schmittlein, Morrison and Colombo, 1987), time in years of 365 days,
parameters ``r, alpha`` (gift rate) and ``s, beta`` (dropout)::

    J        = integral from t_x to T of ((alpha+T)/(alpha+tau))^(r+x)
                                          * (beta+T)^s / (beta+tau)^(s+1) dtau
    P(alive) = 1 / (1 + s J)
    E[Y(t)]  = P(alive) (r+x)(beta+T) / ((alpha+T)(s-1)) * (1 - ((beta+T)/(beta+T+t))^(s-1))

``J`` is integrated in ``u = ln(min(alpha, beta) + tau)`` by Gauss-Legendre
panels whose widths double away from ``t_x`` -- the integrand can fall by
many orders of magnitude right after ``t_x`` for frequent givers -- and is
summed in log space, so thousands of repeat gifts never overflow.

ln J is one vectorised NumPy routine, used both per giver (in Arrow
batches) and by the likelihood fit; everything else is column expressions,
so scoring a giver is a few narrow projections with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.columns import as_date, solicit_flag
from donorlens.operators.gifts import AS_OF, distinct_gifts

DAYS_PER_YEAR = 365.0


@dataclass(frozen=True)
class ParetoNBD:
    r: float
    alpha: float
    s: float
    beta: float


# Parameters used when the population fit is not run.
DEFAULT_PARAMS = ParetoNBD(r=0.8, alpha=1.0, s=0.6, beta=2.0)


def quadrature_rule(panels: int = 12, points: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Nodes ``theta`` in [0, 1] and weights ``omega`` of the graded rule.

    Panel ``j`` covers ``[(2^j - 1), (2^(j+1) - 1)] / (2^panels - 1)``, each
    with a ``points``-point Gauss-Legendre rule; sum(omega) is 1.
    """
    xi, w = np.polynomial.legendre.leggauss(points)
    edges = (2.0 ** np.arange(panels + 1) - 1) / (2.0 ** panels - 1)
    theta, omega = [], []
    for lo, hi in zip(edges[:-1], edges[1:]):
        theta.append(lo + (hi - lo) * (xi + 1) / 2)
        omega.append((hi - lo) / 2 * w)
    return np.concatenate(theta), np.concatenate(omega)


THETA, OMEGA = quadrature_rule()


def repeat_summary(acts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Per giver with a gift before ``as_of``: x, t_x, T (years) and mean gift.

    ``x`` counts distinct gift days minus one.  Aggregates per (contact,
    day) first, then per contact, both partially on the map side.
    """
    g = distinct_gifts(acts, ["contact_id", "amount", "act_date"], until=as_of)
    days = g.groupBy("contact_id", "act_date").agg(F.sum("amount").alias("s"), F.count("amount").alias("n"))
    per = days.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("days"), F.min("act_date").alias("first"), F.max("act_date").alias("last"),
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    return per.select(
        "contact_id", (F.col("days") - 1).cast("bigint").alias("x"),
        (F.datediff("last", "first") / DAYS_PER_YEAR).alias("t_x"),
        (F.datediff(as_date(as_of), "first") / DAYS_PER_YEAR).alias("T"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avgamount"))


def log_j_np(x, t_x, T, p: ParetoNBD) -> np.ndarray:
    """ln J per row by the graded rule, in log space; -inf where t_x = T."""
    x = np.asarray(x, dtype=float)
    t_x = np.asarray(t_x, dtype=float)
    T = np.asarray(T, dtype=float)
    c = min(p.alpha, p.beta)
    k = p.r + x
    a = np.log(t_x + c)
    width = np.log(T + c) - a
    u = a[:, None] + width[:, None] * THETA[None, :]
    tau = np.exp(u) - c
    # u = ln(c + tau), so the log of whichever of alpha, beta equals c is u itself.
    ln_a = u if p.alpha == c else np.log(tau + p.alpha)
    # ln((beta + tau) / (beta + T)), to full precision also where s and beta are both very large
    end_b = (T + p.beta)[:, None]
    ln_b = u - np.log(end_b) if p.beta == c else np.log1p((tau - T[:, None]) / end_b)
    terms = (np.log(OMEGA)[None, :] + k[:, None] * (np.log(T + p.alpha)[:, None] - ln_a)
             - (p.s + 1) * ln_b - np.log(end_b) + u)
    top = terms.max(axis=1) if len(x) else np.zeros(0)
    total = np.exp(terms - top[:, None]).sum(axis=1)
    with np.errstate(divide="ignore"):
        return np.where(width > 0, np.log(np.where(width > 0, width, 1.0)) + top + np.log(total), -np.inf)


def _log_j_udf(p: ParetoNBD):
    @F.pandas_udf("double")
    def log_j(x: pd.Series, t_x: pd.Series, T: pd.Series) -> pd.Series:
        out = log_j_np(x.to_numpy(), t_x.to_numpy(), T.to_numpy(), p)
        return pd.Series(np.where(np.isfinite(out), out, np.nan))
    return log_j


def with_p_alive(df: DataFrame, p: ParetoNBD = DEFAULT_PARAMS, x: str = "x", t_x: str = "t_x",
                 T: str = "T", out: str = "p_alive") -> DataFrame:
    """Add the probability that the giver is still active at the end of the history.

    ln J is evaluated in Arrow batches (one vectorised pass over the 144
    quadrature nodes per batch); the probability is a column expression.
    """
    staged = df.select("*", _log_j_udf(p)(F.col(x), F.col(t_x), F.col(T)).alias("_lnj"))
    z = F.lit(math.log(p.s)) + F.col("_lnj")
    # 1 / (1 + e^z) with z = ln(s J), written so that neither branch overflows; J = 0 gives 1.
    staged = staged.select("*", F.when(~F.isnan("_lnj"), z).alias("_z"))
    zc = F.col("_z")
    prob = (F.when(zc.isNull(), F.lit(1.0)).when(zc > 0, F.exp(-zc) / (1 + F.exp(-zc)))
            .otherwise(1 / (1 + F.exp(zc))))
    return staged.select(*df.columns, prob.alias(out))


def expected_gifts(alive: Column, x: Column, T: Column, t: Column, p: ParetoNBD = DEFAULT_PARAMS) -> Column:
    """Expected gifts in the next ``t`` years (conditional on the history)."""
    scale = alive * (F.lit(p.r) + x.cast("double")) * (T + p.beta) / (T + p.alpha)
    lq = F.log1p(t / (T + p.beta))
    if abs(p.s - 1.0) < 1e-12:
        return scale * lq
    # (1 - q^(s-1)) / (s-1) with q = (beta+T)/(beta+T+t), via expm1 near s = 1.
    return scale * (-F.expm1(F.lit(1.0 - p.s) * lq)) / F.lit(p.s - 1.0)


def with_expectations(summary: DataFrame, p: ParetoNBD = DEFAULT_PARAMS, years: int = 10) -> DataFrame:
    """Add ``p_alive`` and ``expected`` (array of E(0..years)), one pass, no shuffle."""
    alive = with_p_alive(summary, p)
    e = F.transform(F.sequence(F.lit(0), F.lit(years)),
                    lambda t: expected_gifts(F.col("p_alive"), F.col("x"), F.col("T"), t.cast("double"), p))
    return alive.select("*", e.alias("expected"))


def yearly_frequencies(expected: Column, years: int = 10) -> Column:
    """freq_i = E(i) - E(i - 1) for i = 1..years, as an array."""
    return F.transform(F.sequence(F.lit(1), F.lit(years)),
                       lambda i: F.element_at(expected, i + 1) - F.element_at(expected, i))


def discounted_value(amount: Column, freq: Column, rate: float = 0.1) -> Column:
    """Sum over i of amount * freq_i / (1 + rate)^i."""
    disc = F.aggregate(F.arrays_zip(F.sequence(F.lit(1), F.size(freq)).alias("i"), freq.alias("f")),
                       F.lit(0.0), lambda acc, z: acc + z["f"] / F.pow(F.lit(1.0 + rate), z["i"]))
    return amount * disc


def lifetime_table(summary: DataFrame, p: ParetoNBD = DEFAULT_PARAMS, amount: str = "avgamount",
                   rate: float = 0.1, years: int = 10, threshold: float = 2.0) -> DataFrame:
    """Per giver: p_alive, yearly frequencies, clv, score = clv x p_alive and the flag."""
    ex = with_expectations(summary, p, years)
    freq = yearly_frequencies(F.col("expected"), years)
    out = ex.select("*", freq.alias("freq"))
    clv = discounted_value(F.col(amount), F.col("freq"), rate)
    out = out.select("*", clv.alias("clv"))
    return out.select("*", (F.col("clv") * F.col("p_alive")).alias("score"),
                      solicit_flag(F.col("clv") * F.col("p_alive"), threshold).alias("solicit"))


# ----------------------------------------------------------------- fitting

def _lgamma_diff(r: float, x: np.ndarray) -> np.ndarray:
    """ln Gamma(r + x) - ln Gamma(r) for integer counts x (distinct values only)."""
    uniq, inv = np.unique(x, return_inverse=True)
    vals = np.array([math.lgamma(r + v) - math.lgamma(r) for v in uniq])
    return vals[inv]


def log_likelihood_np(x, t_x, T, p: ParetoNBD) -> np.ndarray:
    """Per-row Pareto/NBD log-likelihood, with J from the same quadrature."""
    x = np.asarray(x, dtype=float)
    T = np.asarray(T, dtype=float)
    soft = np.logaddexp(0.0, math.log(p.s) + log_j_np(x, t_x, T, p))
    return (_lgamma_diff(p.r, x) + p.r * math.log(p.alpha)
            - (p.r + x) * np.log(p.alpha + T) - p.s * np.log1p(T / p.beta) + soft)


@dataclass
class RepeatFit:
    params: ParetoNBD
    log_likelihood: float
    donors: int
    converged: bool
    iterations: int


# Histories that a task evaluates together, and the curves that stand for the integrals of each count of gifts.
BLOCK_ROWS = 200_000
DEGREE, PANEL_WIDTH, FAR = 16, 1.5, 8.0
_NODES = np.cos(np.pi * (np.arange(DEGREE - 1) + 0.5) / (DEGREE - 1))
_SERIES = np.polynomial.chebyshev.chebvander(_NODES, DEGREE - 1)
_SLOPES = np.stack([np.polynomial.chebyshev.chebval(_NODES, np.polynomial.chebyshev.chebder(e)) for e in np.eye(DEGREE)], axis=1)


class Histories:
    """Histories ``x, t_x, T`` with counts ``w``, arranged so that their likelihood needs few integrals.

    An integral from ``t_x`` to ``T`` is the difference of two that end at one far date.  For givers
    with equal ``x`` these depend on the date only, and smoothly.  They solve a linear differential
    equation, so one integral per stretch of time gives a Chebyshev series for all others.  Each
    series is read once per date, however many histories start or end there.
    """

    def __init__(self, rows: pd.DataFrame):
        self.w = rows["w"].to_numpy(float)
        self.counts, place = np.unique(rows["x"].to_numpy(float), return_inverse=True)
        at, dates = pd.factorize(np.concatenate([rows["t_x"].to_numpy(float), rows["T"].to_numpy(float)]))
        spot, pairs = pd.factorize(np.tile(place, 2) * len(dates) + at)
        self.date, self.place = dates[pairs % len(dates)], pairs // len(dates)
        self.last, self.end = np.split(spot, 2)

    def _tails(self, p: ParetoNBD) -> np.ndarray:
        """Per date: s times the integral from there to the far date, scaled to the date."""
        c, latest = min(p.alpha, p.beta), self.date.max()
        far, start, width = FAR * latest, math.log(c), math.log1p(latest / c)
        panels = max(1, math.ceil(width / PANEL_WIDTH))
        k = p.r + self.counts[:, None]
        t = c * np.expm1((np.arange(panels) + 1) * width / panels)
        x, t = np.repeat(self.counts, panels), np.tile(t, len(self.counts))
        ends = p.s * np.exp(log_j_np(x, t, np.full(len(t), far), p) - (p.r + x) * np.log((p.alpha + far) / (p.alpha + t))
                            - p.s * np.log1p((far - t) / (p.beta + t)))
        # With u = ln(c + date), the scaled integral y has dy/du = pull y - flow; y is known where a panel ends.
        t = c * np.expm1((np.arange(panels)[:, None] + (_NODES + 1) / 2).ravel() * width / panels)
        flow = (c + t) * p.s / (p.beta + t)
        pull = (k * (c + t) / (p.alpha + t) + flow).reshape(-1, DEGREE - 1, 1)
        flow = np.tile(flow, len(self.counts)).reshape(-1, DEGREE - 1, 1)
        system, known = np.ones((len(x), DEGREE, DEGREE)), np.empty((len(x), DEGREE, 1))
        system[:, 1:] = (pull * _SERIES - _SLOPES * 2 * panels / width) / (1 + pull)
        known[:, 0, 0], known[:, 1:] = ends, flow / (1 + pull)
        series = np.ascontiguousarray(np.linalg.solve(system, known)[:, :, 0].T)

        at = (np.log(self.date + c) - start) * panels / width
        panel = np.clip(at.astype(np.int64), 0, panels - 1)
        v, which = 2 * (at - panel) - 1, self.place * panels + panel
        last, before = np.zeros(len(v)), np.zeros(len(v))
        for factor in series[:0:-1]:
            last, before = 2 * v * last - before + factor[which], last
        return v * last - before + series[0][which]

    def log_likelihood(self, p: ParetoNBD) -> float:
        """Summed log-likelihood of all givers in the block."""
        if self.date.max() == 0:  # nobody's history has begun
            return 0.0
        tail, x = self._tails(p), self.counts[self.place]
        grown = (p.r + x) * np.log(p.alpha + self.date) + p.s * np.log1p(self.date / p.beta)
        fixed = (_lgamma_diff(p.r, self.counts) + p.r * math.log(p.alpha))[self.place] - grown
        # ln(1 + s J) = grown(T) - grown(t_x) + ln(tail(t_x) + e^(grown(t_x) - grown(T)) (1 - tail(T)))
        rows = fixed[self.last] + np.log(tail[self.last] + np.exp(grown[self.last] - grown[self.end]) * (1 - tail)[self.end])
        return float(np.dot(self.w, rows))


# Above this many distinct histories, the search first runs on histories grouped by stretches of this many years.
MANY_HISTORIES, STRETCH = 50_000, 0.25


def _for_steps(histories: DataFrame) -> DataFrame:
    """Histories ordered by x; every step of the fit visits all partitions, so there are only a few for each core."""
    return histories.repartitionByRange(2 * histories.sparkSession.sparkContext.defaultParallelism, "x", "T")


def _compressed(summary: DataFrame) -> DataFrame:
    """Distinct (x, t_x, T) histories with their counts: the fit's input."""
    return _for_steps(summary.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).alias("w")))


def _grouped(hist: DataFrame) -> DataFrame:
    """Histories with equal x whose last gift and length fall in the same stretches, as one with their mean dates.

    The calendar bounds their number, and every history counts.
    """
    def mean(c):
        return (F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(c)

    return _for_steps(hist.groupBy("x", F.floor(F.col("t_x") / STRETCH).alias("a"), F.floor(F.col("T") / STRETCH).alias("b"))
                      .agg(mean("t_x"), mean("T"), F.sum("w").alias("w")).drop("a", "b"))


def total_log_likelihood(hist: DataFrame, points: list[ParetoNBD]) -> np.ndarray:
    """Summed log-likelihood at several parameter points in one Spark job.

    Each task evaluates its rows with NumPy and emits one row of partial
    sums; the driver adds those rows (one per task, so at most the
    partition count), which spares a shuffle stage per evaluation.
    """
    m = len(points)

    def partial(batches):
        acc, waiting = np.zeros(m), []

        def add():
            block = Histories(pd.concat(waiting))
            waiting.clear()
            return np.array([block.log_likelihood(p) for p in points])

        for pdf in batches:
            if len(pdf):
                waiting.append(pdf)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                acc += add()
        if waiting:
            acc += add()
        yield pd.DataFrame({f"l{j}": [acc[j]] for j in range(m)})

    schema = ", ".join(f"l{j} double" for j in range(m))
    parts = hist.mapInPandas(partial, schema).collect()
    return np.array([sum(r[f"l{j}"] for r in parts) for j in range(m)])


def _params(theta) -> ParetoNBD:
    """Parameters from the search coordinates (ln r, ln alpha, ln s/beta, ln beta).

    The mean dropout rate s/beta is well determined while s and beta alone
    can drift together along a ridge; searching over their ratio keeps the
    coordinates nearly independent.
    """
    r, a, ratio, b = np.exp(theta)
    return ParetoNBD(float(r), float(a), float(ratio * b), float(b))


def _coords(p: ParetoNBD) -> np.ndarray:
    return np.log([p.r, p.alpha, p.s / p.beta, p.beta])


@dataclass
class _Search:
    """Where a search stands: coordinates, mean negative log-likelihood there and the inverse of its curvature."""

    theta: np.ndarray
    value: float
    inverse: np.ndarray
    converged: bool
    iterations: int


def _search(hist: DataFrame, donors: int, theta: np.ndarray, inverse: np.ndarray, max_iter: int, grad_tol: float, bound: float) -> _Search:
    """BFGS from ``theta``; each iteration is normally one Spark job.

    It evaluates the line-search candidates together with the central-difference stencil
    around the full step, so the gradient at an accepted full step comes for free.
    """
    scale = max(donors, 1)
    h = 1e-5
    eye = np.eye(4)
    steps = np.array([1.0, 0.4, 0.1, 0.01])

    def stencil(th):
        return [th + h * e for e in eye] + [th - h * e for e in eye]

    def evaluate(thetas):
        return -total_log_likelihood(hist, [_params(t) for t in thetas]) / scale

    def grad_from(vals):
        return (vals[0:4] - vals[4:8]) / (2 * h)

    H = inverse
    v = evaluate([theta] + stencil(theta))
    f, g = v[0], grad_from(v[1:])
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) < grad_tol:
            converged = True
            break
        d = -H @ g
        if d @ g >= 0:
            H, d = np.eye(4), -g
        cand = [np.clip(theta + a * d, -bound, bound) for a in steps]
        v = evaluate(cand + stencil(cand[0]))
        vals = v[:len(steps)]
        ok = [i for i, x in enumerate(vals) if np.isfinite(x) and x <= f + 1e-4 * steps[i] * (d @ g)]
        if not ok:
            if np.array_equal(H, np.eye(4)):
                break
            H = np.eye(4)
            continue
        new = cand[ok[0]]
        if ok[0] == 0:
            f_new, g_new = vals[0], grad_from(v[len(steps):])
        else:
            w = evaluate([new] + stencil(new))
            f_new, g_new = w[0], grad_from(w[1:])
        sk, yk = new - theta, g_new - g
        if sk @ yk > 1e-12:
            rho = 1.0 / (sk @ yk)
            V = np.eye(4) - rho * np.outer(sk, yk)
            H = V @ H @ V.T + rho * np.outer(sk, sk)
        settled = abs(f - f_new) <= 1e-15 * max(1.0, abs(f)) and np.max(np.abs(g_new)) < 1e-5
        theta, f, g = new, f_new, g_new
        if settled:
            converged = True
            break
    return _Search(theta, f, H, converged, it)


def fit_repeat_model(summary: DataFrame, start: ParetoNBD = ParetoNBD(1.0, 1.0, 1.0, 1.0),
                     max_iter: int = 200, grad_tol: float = 1e-7, bound: float = 12.0) -> RepeatFit:
    """Maximise the Pareto/NBD likelihood over all givers (BFGS on log-parameters).

    The histories are compressed to distinct ``(x, t_x, T)`` with counts and
    cached.  Where there are many, a first search runs on grouped histories, whose
    number the calendar bounds; the search over all of them starts from its result and
    curvature, and needs a few passes only.  The driver holds four parameters and a 4x4
    matrix.  ``converged`` is true when the gradient test is met before ``max_iter``
    and away from the bounds (``|ln param| < bound``).  The search runs over
    ln r, ln alpha, ln(s / beta) and ln beta.
    """
    hist = _compressed(summary).persist()
    try:
        size = hist.agg(F.sum("w").alias("donors"), F.count("*").alias("histories")).first()
        donors, theta, inverse = int(size.donors or 0), _coords(start), np.eye(4)
        if size.histories > MANY_HISTORIES:
            grouped = _grouped(hist).persist()
            first = _search(grouped, donors, theta, inverse, max_iter, grad_tol, bound)
            grouped.unpersist()
            if first.converged:
                theta, inverse = first.theta, first.inverse
        found = _search(hist, donors, theta, inverse, max_iter, grad_tol, bound)
        params = _params(found.theta)
        at_bound = bool(np.any(np.abs(found.theta) >= bound - 1e-9) or abs(math.log(params.s)) >= bound - 1e-9)
        return RepeatFit(params, float(-found.value * max(donors, 1)), donors, found.converged and not at_bound, found.iterations)
    finally:
        hist.unpersist()
