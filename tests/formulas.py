"""Reference formulas, evaluated on full in-memory matrices without the library's optimisations."""

import math
import re
from typing import NamedTuple

import numpy as np

PADDING_CHARS = " \t\r"


class ReferenceFit(NamedTuple):
    components: np.ndarray
    noise: float
    history: list

    @property
    def converged(self):
        return self.history[-1][-1]


def patterned(width):
    return np.array(
        [
            [((7 * (j + 1) * (k + 2)) % 11 - 5) / 4 + (j == k) for k in (0, 1)]
            for j in range(width)
        ]
    )


def compute_latent_means(centred, components, noise):
    return (
        centred
        @ components
        @ np.linalg.inv(components.T @ components + noise * np.eye(components.shape[1]))
    )


def fit(rows, dim, steps=100, start=None, per_row=False):
    n_rows, width = rows.shape
    rng = np.random.RandomState(42)
    components, noise = start or (rng.normal(size=(width, dim)), rng.normal())
    centred = rows - rows.mean(axis=0)
    history = []
    while len(history) < steps and not (history and history[-1][-1]):
        scores = compute_latent_means(centred, components, noise)
        posterior_cov = noise * np.linalg.inv(
            components.T @ components + noise * np.eye(dim)
        )
        cross_products = centred.T @ scores
        new_components = cross_products @ np.linalg.inv(
            scores.T @ scores + posterior_cov * (n_rows if per_row else 1)
        )
        new_noise = (
            np.vdot(centred, centred) - np.trace(new_components.T @ cross_products)
        ) / (n_rows * width)
        deltas = np.linalg.norm(new_components - components), abs(new_noise - noise)
        history.append((len(history) + 1, new_noise, *deltas, bool(max(deltas) < 1e-4)))
        components, noise = new_components, new_noise
    return ReferenceFit(components, noise, history)


def compute_spectrum(rows, weights=None):
    """Compute the covariance matrix's eigenvalues and sign-normalised eigenvectors using SVD."""
    weights = np.ones(len(rows)) if weights is None else weights
    centred = (rows - np.average(rows, axis=0, weights=weights)) * np.sqrt(
        weights / weights.sum()
    )[:, None]
    _, singular_values, vt = np.linalg.svd(centred, full_matrices=False)
    return (
        singular_values**2,
        np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in vt]).T,
    )


def rank(rows):
    return int((compute_spectrum(rows)[0] > 1e-9).sum()) if len(rows) else 0


def axes(rows, n_components=3):
    return compute_spectrum(rows)[1][:, :n_components]


def compute_projection_residuals(rows, training_rows):
    centred = rows - training_rows.mean(axis=0)
    basis = axes(training_rows)
    return centred - centred @ basis @ basis.T


def smoothed_covariance(rows, dim):
    """Return the covariance with all but the top ``dim`` eigenvalues averaged, and that average (the noise variance)."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    eigenvalues[:-dim] = eigenvalues[:-dim].mean()
    return eigenvectors * eigenvalues @ eigenvectors.T, eigenvalues[0]


def log_density(rows, mean, covariance):
    centred = rows - mean
    sq_mahalanobis = np.sum(centred * np.linalg.solve(covariance, centred.T).T, axis=-1)
    return -(sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2


def marginal_log_density(rows, mean, covariance):
    """Return the log density of each row's non-NaN values, averaged over the rows."""
    observed = ~np.isnan(rows)
    return np.mean(
        [
            log_density(row[mask], mean[mask], covariance[np.ix_(mask, mask)])
            for row, mask in zip(rows, observed)
        ]
    )


def standard_scale(rows):
    return np.where(np.ptp(rows, axis=0) > 0, rows.std(axis=0), 1.0)


def field_fault(field):
    field = field.strip(PADDING_CHARS)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field):
        return None if math.isfinite(float(field)) else "not_finite"
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", field, re.IGNORECASE | re.ASCII):
        return "not_finite"
    return "not_a_number" if field else "empty_field"


def numbers(line):
    fields = line.split(",")
    return None if any(map(field_fault, fields)) else [float(field) for field in fields]


def get_rejection_reason(line, width):
    """Return the rejection reason and first invalid field index, or ``None`` for a valid row of ``width`` fields."""
    if not line.strip(PADDING_CHARS):
        return "blank", None
    fields = line.split(",")
    errors = [
        (field_fault(field), position)
        for position, field in enumerate(fields)
        if field_fault(field)
    ]
    return (
        errors[0] if errors else None if len(fields) == width else ("wrong_width", None)
    )


def parse_text_matrix(lines):
    rows = [row for row in map(numbers, lines) if row]
    return np.array([row for row in rows if len(row) == len(rows[0])])


def unquoted(text):
    text = text.strip(PADDING_CHARS)
    return (
        text[1:-1]
        if len(text) > 1 and text[0] == text[-1] and text[0] in "'\""
        else text
    )


def arff(lines):
    """Parse an ARFF file into (name, labels) attributes and valid rows keyed by their position in ``lines``."""
    attributes, rows, in_data = [], {}, False
    for position, line in enumerate(line.strip(PADDING_CHARS) for line in lines):
        if not line or line[0] == "%":
            continue
        if in_data:
            fields = [field.strip(PADDING_CHARS) for field in line.split(",")]
            pairs = [(field, labels) for field, (_, labels) in zip(fields, attributes)]
            is_valid = all(
                f == "?" or (unquoted(f) in labels if labels else not field_fault(f))
                for f, labels in pairs
            )
            if is_valid and len(fields) == len(attributes):
                rows[position] = [
                    None if f == "?" else unquoted(f) if labels else float(f)
                    for f, labels in pairs
                ]
        elif line.lower().split()[0] == "@attribute":
            rest = line[len("@attribute") :].strip()
            name_end = (
                rest.index(rest[0], 1) + 1
                if rest[0] in "'\""
                else re.search(r"[\s{]", rest).start()
            )
            labels = rest[name_end:].partition("{")[2].rpartition("}")[0]
            attributes.append(
                (
                    unquoted(rest[:name_end]),
                    list(map(unquoted, labels.split(","))) if labels else None,
                )
            )
        else:
            in_data = line.lower() == "@data"
    return attributes, rows


def fit_with_missing_values(rows, dim, steps):
    """Estimate the mean and covariance by expectation-maximisation, imputing one incomplete row at a time."""
    mean = np.nanmean(rows, axis=0)
    covariance = np.diag(np.nanvar(rows, axis=0))
    for _ in range(steps):
        imputed = rows.copy()
        conditional_cov = np.zeros_like(covariance)
        for index in np.flatnonzero(np.isnan(rows).any(axis=1)):
            missing = np.isnan(rows[index])
            coefficients = np.linalg.solve(
                covariance[np.ix_(~missing, ~missing)],
                covariance[np.ix_(~missing, missing)],
            )
            imputed[index, missing] = (
                mean[missing] + (rows[index] - mean)[~missing] @ coefficients
            )
            conditional_cov[np.ix_(missing, missing)] += (
                covariance[np.ix_(missing, missing)]
                - covariance[np.ix_(missing, ~missing)] @ coefficients
            )
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.cov(imputed.T, bias=True) + conditional_cov / len(rows)
        )
        eigenvalues[:-dim] = eigenvalues[:-dim].mean()
        mean = imputed.mean(axis=0)
        covariance = eigenvectors * eigenvalues @ eigenvectors.T
    return mean, covariance


def min_kmeans_cost(points, k, n_restarts):
    """Return the lowest sum of squared distances from Lloyd's algorithm over several k-means++ initialisations."""
    rng, costs = np.random.default_rng(0), []

    def compute_sq_distances(centres):
        return np.array([np.sum((points - centre) ** 2, axis=1) for centre in centres])

    for _ in range(n_restarts):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_distances = compute_sq_distances(centres).min(axis=0)
            centres.append(rng.choice(points, p=min_distances / min_distances.sum()))
        for _ in range(50):
            assignments = compute_sq_distances(centres).argmin(axis=0)
            centres = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        costs.append(compute_sq_distances(centres).min(axis=0).sum())
    return min(costs)


def held_out_log_density(rows, folds, dim):
    total = 0.0
    for fold in np.unique(folds):
        training = rows[folds != fold]
        total += log_density(
            rows[folds == fold],
            training.mean(axis=0),
            smoothed_covariance(training, dim)[0],
        ).sum()
    return total / len(rows)


def argsort_by_distance(points, query_point):
    """Return point indices sorted by squared distance (rounded to six decimals), breaking ties by index."""
    return np.argsort(
        np.sum((points - query_point) ** 2, axis=1).round(6), kind="stable"
    ).tolist()


def bootstrap_errors(rows, n_resamples):
    """Return bootstrap standard errors of the top three principal axes and their variances."""
    rng = np.random.default_rng(0)
    reference_axes = axes(rows)
    vectors = []
    variances = []
    for _ in range(n_resamples):
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.cov(rows[rng.integers(len(rows), size=len(rows))].T, bias=True)
        )
        top_axes = eigenvectors[:, :-4:-1]
        vectors.append(top_axes * np.sign(np.sum(top_axes * reference_axes, axis=0)))
        variances.append(eigenvalues[:-4:-1])
    return np.std(vectors, axis=0), np.std(variances, axis=0)
