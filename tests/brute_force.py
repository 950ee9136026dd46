"""In-memory reference results for each plan. Each public method is named after the plan it checks."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache, cached_property
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests import formulas


def is_complete_vector(vector, width):
    return (
        vector is not None
        and len(vector) == width > 0
        and np.isfinite(np.array(vector, dtype=float)).all()
    )


def is_complete_matrix(matrix, height, width=None):
    return len(matrix or ()) == height and all(
        is_complete_vector(row, width or len(matrix[0] or ())) for row in matrix
    )


def make_pandas_df(**columns):
    """Build a pandas DataFrame, expanding a matrix ``c`` into columns ``c0``, ``c1`` and so on."""
    flat = {}
    for name, values in columns.items():
        flat |= (
            {f"{name}{k}": column for k, column in enumerate(values.T)}
            if np.ndim(values) == 2
            else {name: values}
        )
    return pd.DataFrame(flat)


def records(rows, columns):
    return pd.DataFrame(list(rows), columns=columns.split())


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_field_values(rows, name):
    return [getattr(row, name) for row in rows]


def matrix(rows, name="features"):
    return np.array(get_field_values(rows, name), dtype=float)


def agreement(rows, other_rows):
    if min(formulas.rank(rows), formulas.rank(other_rows)) < 3:
        return None
    return np.sum((formulas.axes(rows).T @ formulas.axes(other_rows)) ** 2) / 3


class InputTables:
    """Cached access to a directory's Parquet tables and the matrices derived from them."""

    def __init__(self, data_dir):
        self._data_dir = data_dir
        self.table = cache(self._read)

    def _read(self, name):
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        return [
            SimpleNamespace(**row)
            for row in table.sort_by(table.column_names[0]).to_pylist()
        ]

    @cached_property
    def codes(self):
        return {row.class_name.encode(): row.code for row in self.table("class_codes")}

    @cached_property
    def observations(self):
        return [
            row
            for row in self.table("observations")
            if is_complete_vector(row.features, 16)
        ]

    @cached_property
    def rows(self):
        return matrix(self.observations)

    @cached_property
    def ids(self):
        return get_field_values(self.observations, "obs_id")

    @cached_property
    def scores(self):
        return (self.rows - self.rows.mean(axis=0)) @ formulas.axes(self.rows)

    @cached_property
    def by_site(self):
        sites = group_by_key(self.observations, lambda row: row.site_id)
        return {site: matrix(rows) for site, rows in sites.items() if site is not None}

    @cached_property
    def gappy(self):
        """Observations with the expected width, and their feature matrix with NaN for missing values."""
        rows = [
            row for row in self.table("observations") if len(row.features or ()) == 16
        ]
        features = matrix(rows)
        return rows, np.where(np.isfinite(features), features, np.nan)

    @cached_property
    def profiles(self):
        return [
            row
            for row in self.table("wide_profiles")
            if is_complete_vector(row.levels, 4096)
        ]

    @cached_property
    def levels(self):
        return matrix(self.profiles, "levels")

    @cached_property
    def embeddings(self):
        return [
            row
            for row in self.table("embeddings")
            if is_complete_vector(row.embedding, 64)
        ]

    @cached_property
    def text(self):
        return formulas.parse_text_matrix(
            get_field_values(self.table("matrix_lines"), "line")
        )

    def files(self, name):
        return group_by_key(self.table(name), lambda row: row.file_name)

    @cached_property
    def arff(self):
        """Each ARFF file's attributes and its valid rows keyed by line id."""
        parsed = {}
        for name, lines in self.files("arff_lines").items():
            attributes, rows = formulas.arff(get_field_values(lines, "line"))
            parsed[name] = attributes, {
                lines[position].line_id: row for position, row in rows.items()
            }
        return parsed

    @cached_property
    def screening(self):
        """Line ids and matrix of the complete rows in the standard ARFF schema. The last column is the class code."""
        codes, rows_by_id = {"screen_clear": 0, "screen_flagged": 1}, {}
        for attributes, rows in self.arff.values():
            if [bool(labels) for _, labels in attributes] == [False] * 8 + [
                True
            ] and attributes[8][0] == "class":
                encoded = {
                    line_id: [*row[:8], codes.get(row[8])]
                    for line_id, row in rows.items()
                }
                rows_by_id |= {
                    line_id: row for line_id, row in encoded.items() if None not in row
                }
        return np.array(sorted(rows_by_id)), np.array(
            [rows_by_id[line_id] for line_id in sorted(rows_by_id)]
        )

    @cached_property
    def sparse(self):
        """The sparse matrix as a dense array."""
        row_indices = {
            row.row_id: index for index, row in enumerate(self.table("sparse_rows"))
        }
        dense = np.zeros((len(row_indices), 25_000))
        for entry in self.table("sparse_entries"):
            if (
                entry.row_id in row_indices
                and is_complete_vector([entry.feature, entry.value], 2)
                and 0 <= entry.feature < 25_000
            ):
                dense[row_indices[entry.row_id], entry.feature] += entry.value
        return dense

    @cached_property
    def batches(self):
        deduplicated = {row.batch_id: row for row in self.table("batch_sums")}.values()
        return [
            b
            for b in deduplicated
            if (b.n_rows or 0) > 0
            and is_complete_vector(b.totals, 6)
            and is_complete_matrix(b.products, 6, 6)
        ]

    def models(self, whole=True):
        """Return each site's valid models, oldest first. ``whole`` also requires valid means and noise variance."""
        valid_models = [
            model
            for model in self.table("site_models")
            if is_complete_matrix(model.components, 16)
        ]
        if whole:
            valid_models = [
                m
                for m in valid_models
                if is_complete_vector(m.means, 16)
                and 0 < (m.noise_variance or 0) < np.inf
            ]
        valid_models.sort(key=lambda model: (model.valid_from, model.model_id))
        return group_by_key(valid_models, lambda model: model.site_id)

    def in_force(self, whole=True):
        models = self.models(whole)
        for row in self.observations:
            candidates = [
                model
                for model in models[row.site_id]
                if row.measured_at and model.valid_from <= row.measured_at
            ]
            if candidates:
                yield row, candidates[-1]


class ExpectedResults(InputTables):
    def reduce_embeddings(self):
        rows = matrix(self.embeddings, "embedding")
        ids = get_field_values(self.embeddings, "vec_id")
        labels = get_field_values(self.embeddings, "label")
        return make_pandas_df(
            vec_id=ids, label=labels, c=rows @ formulas.fit(rows, 2).components
        )

    def reduce_numeric_columns(self):
        item_features = [
            (i, [i.l_quantity, i.l_extendedprice, i.l_discount, i.l_tax])
            for i in self.table("lineitem")
        ]
        items, rows = zip(
            *[(item, row) for item, row in item_features if is_complete_vector(row, 4)]
        )
        rows = rows / formulas.standard_scale(np.array(rows))
        keys = {
            name: get_field_values(items, name)
            for name in ("l_orderkey", "l_linenumber")
        }
        return make_pandas_df(**keys, c=rows @ formulas.fit(rows, 2).components)

    def reduce_table(self):
        reduced = self.rows @ formulas.fit(self.rows, 3).components
        return make_pandas_df(
            obs_id=self.ids,
            site_id=get_field_values(self.observations, "site_id"),
            c=reduced,
        )

    def reduce_wide_profiles(self):
        labelled = [row for row in self.profiles if row.label in self.codes]
        codes = [self.codes[row.label] for row in labelled]
        rows = np.column_stack([matrix(labelled, "levels"), codes])
        return make_pandas_df(
            profile_id=get_field_values(labelled, "profile_id"),
            code=codes,
            c=rows @ formulas.fit(rows, 2, 10).components,
        )

    def project(self):
        rows = (
            (row.obs_id, k, model.model_id, value)
            for row, model in self.in_force(whole=False)
            for k, value in enumerate(np.dot(row.features, model.components))
        )
        return records(rows, "obs_id component model_id value")

    def latent_scores(self):
        rows = []
        for row, model in self.in_force():
            centred = np.subtract(row.features, model.means)
            scores = formulas.compute_latent_means(
                centred, np.array(model.components), model.noise_variance
            )
            rows += [
                (row.obs_id, k, model.model_id, value) for k, value in enumerate(scores)
            ]
        return records(rows, "obs_id component model_id value")

    def explained_variance(self):
        eigenvalues = formulas.compute_spectrum(self.text)[0]
        eigenvalues[eigenvalues < 1e-9] = 0
        return make_pandas_df(
            component=range(len(eigenvalues)),
            variance=eigenvalues,
            share=eigenvalues / eigenvalues.sum(),
            cumulative_share=eigenvalues.cumsum() / eigenvalues.sum(),
            noise_variance=[eigenvalues[k:].mean() for k in range(1, len(eigenvalues))]
            + [None],
        )

    def arff_attribute_summary(self):
        cells = defaultdict(list)
        for attributes, rows in self.arff.values():
            for row in rows.values():
                label = {
                    name: cell
                    for (name, labels), cell in zip(attributes, row)
                    if labels
                }.get("class")
                for (name, labels), cell in zip(attributes, row):
                    if not labels:
                        cells[label or "?", name].append(cell)
        series = {key: pd.Series(values, dtype=float) for key, values in cells.items()}
        rows = (
            (*key, len(s), s.isna().sum(), (s == 0).sum(), s.mean(), s.std())
            for key, s in series.items()
        )
        return records(rows, "label attribute n_cells n_missing n_zero mean stddev")

    def write_components(self):
        return make_pandas_df(
            feature=range(16), c=formulas.fit(self.rows, 3).components
        )

    @staticmethod
    def _outcome(fit, **extra_columns):
        features = range(len(fit.components))
        return make_pandas_df(
            feature=features,
            c=fit.components,
            **extra_columns,
            noise_variance=fit.noise,
            iterations=len(fit.history),
            converged=fit.converged,
        )

    def fit(self):
        return self._outcome(formulas.fit(matrix(self.embeddings, "embedding"), 3))

    def fit_maximum_likelihood(self):
        return self._outcome(formulas.fit(self.rows, 3, per_row=True))

    def fit_history(self):
        history = formulas.fit(self.text, 2, 10).history
        history_df = records(
            history, "iteration noise_variance delta_c delta_noise converged"
        )
        return history_df.assign(
            delta_noise=history_df.delta_noise.where(
                history_df.delta_noise >= 1e-8, 0.0
            )
        )

    def fit_standardized(self):
        scale = formulas.standard_scale(self.text)
        fit = formulas.fit(self.text / scale, 3)
        mean = self.text.mean(axis=0)
        return make_pandas_df(
            feature=range(len(scale)),
            mean=mean,
            scale=scale,
            c=fit.components,
            noise_variance=fit.noise,
        )

    def fit_from_sums(self):
        n_rows = sum(get_field_values(self.batches, "n_rows"))
        totals, products = (
            matrix(self.batches, name).sum(axis=0) for name in ("totals", "products")
        )
        factor = np.linalg.cholesky(
            (products + products.T) / 2 - np.outer(totals, totals) / n_rows
        ).T / np.sqrt(2)
        synthetic_rows = np.vstack([factor, -factor, np.zeros((n_rows - 12, 6))])
        fit = formulas.fit(synthetic_rows, 2)
        return make_pandas_df(
            feature=range(6),
            mean=totals / n_rows,
            c=fit.components,
            n_rows=n_rows,
            noise_variance=fit.noise,
        )

    def fit_resume(self):
        fit = formulas.fit(self.levels, 2, 10)
        return (
            self._outcome(fit)
            .drop(columns="converged")
            .assign(resumed_after=min(4, len(fit.history)))
        )

    def fit_by_group(self):
        site_results = {
            site: self._outcome(formulas.fit(rows, 3), n_rows=len(rows))
            for site, rows in self.by_site.items()
            if formulas.rank(rows) > 3
        }
        return pd.concat(site_results, names=["site_id"]).reset_index(level=0)

    def refit_site_models(self):
        entries = []
        for site, (*_, model) in self.models().items():
            rows = self.by_site.get(site, [])
            initial_components = np.array(model.components)
            if formulas.rank(rows) > initial_components.shape[1]:
                fit = formulas.fit(
                    rows,
                    initial_components.shape[1],
                    10,
                    (initial_components, model.noise_variance),
                )
                metadata = fit.noise, len(fit.history), model.model_id
                entries += [
                    (site, *index, value, *metadata)
                    for index, value in np.ndenumerate(fit.components)
                ]
        return records(
            entries,
            "site_id feature component value noise_variance iterations start_model_id",
        )

    def fit_robust(self):
        inlier_mask = np.ones(len(self.rows), dtype=bool)
        for n_rounds in range(1, 11):
            inliers = self.rows[inlier_mask]
            distances = np.sum(
                formulas.compute_projection_residuals(self.rows, inliers) ** 2, axis=1
            )
            previous_mask = inlier_mask
            inlier_mask = distances <= 4 * distances[inlier_mask].mean()
            if (inlier_mask == previous_mask).all():
                break
        return make_pandas_df(
            feature=range(16),
            mean=inliers.mean(axis=0),
            a=formulas.axes(inliers),
            n_kept=len(inliers),
            rounds=n_rounds,
        )

    def dimension_sweep(self):
        centred = self.rows - self.rows.mean(axis=0)
        rows = []
        for dim in range(1, min(9, formulas.rank(self.rows))):
            fit = formulas.fit(self.rows, dim)
            explained_ratio = np.sum(
                (centred @ fit.components @ np.linalg.pinv(fit.components)) ** 2
            ) / np.sum(centred**2)
            rows.append(
                (dim, fit.noise, len(fit.history), fit.converged, explained_ratio)
            )
        return records(rows, "dim noise_variance iterations converged kept_share")

    def cross_validate_dimension(self):
        folds = (
            np.array(
                [
                    row.obs_id if row.specimen_id is None else row.specimen_id
                    for row in self.observations
                ]
            )
            % 5
        )
        scores = np.array(
            [
                formulas.held_out_log_density(self.rows, folds, dim)
                for dim in range(1, 16)
            ]
        )
        return make_pandas_df(
            dim=range(1, 16), log_likelihood=scores, is_best=scores == scores.max()
        )

    def sparse_fit(self):
        fit = formulas.fit(self.sparse, 3, 10)
        return make_pandas_df(
            feature=range(25_000),
            mean=self.sparse.mean(axis=0),
            c=fit.components,
            noise_variance=fit.noise,
        )

    def sparse_reduce(self):
        components = formulas.fit(self.sparse, 2, 10).components
        residuals = self.sparse - self.sparse.mean(axis=0)
        residuals -= residuals @ components @ np.linalg.pinv(components)
        ids = get_field_values(self.table("sparse_rows"), "row_id")
        return make_pandas_df(
            row_id=ids,
            c=self.sparse @ components,
            sq_residual=np.einsum("ij,ij->i", residuals, residuals),
        )

    def principal_axes(self):
        eigenvalues, eigenvectors = formulas.compute_spectrum(self.rows)
        rows = (
            (k, j, eigenvectors[j, k], eigenvalues[k]) for k, j in np.ndindex(3, 16)
        )
        return records(rows, "component feature loading variance")

    def wide_top_loadings(self):
        rows = []
        for k, axis in enumerate(formulas.axes(self.levels).T):
            top_features = sorted(range(4096), key=lambda j: (-abs(axis[j]), j))[:20]
            rows += [(k, j, index + 1, axis[j]) for index, j in enumerate(top_features)]
        return records(rows, "component feature rank loading")

    def whitened_scores(self):
        whitened = self.scores / self.scores.std(axis=0)
        return make_pandas_df(
            obs_id=self.ids, w=whitened, t_squared=np.sum(whitened**2, axis=1)
        )

    def reconstruct_rows(self):
        reconstructed = self.rows - formulas.compute_projection_residuals(
            self.rows, self.rows
        )
        return make_pandas_df(
            obs_id=np.repeat(self.ids, 16),
            feature=np.tile(range(16), len(self.ids)),
            value=reconstructed.ravel(),
        )

    def residual_outliers(self):
        residuals = formulas.compute_projection_residuals(self.rows, self.rows)
        scored = zip(
            get_field_values(self.observations, "site_id"),
            self.ids,
            np.sum(residuals**2, axis=1),
            np.abs(residuals).argmax(1),
        )
        rows = [
            (site, index + 1, *row[1:])
            for site, site_rows in group_by_key(scored, lambda row: row[0]).items()
            for index, row in enumerate(
                sorted(site_rows, key=lambda row: (-round(row[2], 6), row[1]))[:10]
            )
            if site is not None
        ]
        return records(rows, "site_id rank obs_id sq_residual worst_feature")

    def row_log_likelihood(self):
        covariance, _ = formulas.smoothed_covariance(self.rows, 3)
        log_densities = formulas.log_density(
            self.rows, self.rows.mean(axis=0), covariance
        )
        return make_pandas_df(obs_id=self.ids, log_likelihood=log_densities)

    def impute_missing(self):
        mean, (covariance, _), imputed = (
            self.rows.mean(axis=0),
            formulas.smoothed_covariance(self.rows, 3),
            [],
        )
        for row, features in zip(*self.gappy):
            observed = ~np.isnan(features)
            for j in np.flatnonzero(~observed):
                coefficients = np.linalg.solve(
                    covariance[np.ix_(observed, observed)], covariance[observed, j]
                )
                variance = covariance[j, j] - coefficients @ covariance[observed, j]
                imputed.append(
                    (
                        row.obs_id,
                        j,
                        mean[j] + coefficients @ (features - mean)[observed],
                        np.sqrt(variance),
                    )
                )
        return records(imputed, "obs_id feature value stddev")

    def class_centroids(self):
        rows = []
        for name, code in self.codes.items():
            scores = self.scores[[row.label == name for row in self.observations]]
            stats = (
                [*scores.mean(axis=0), scores.var(axis=0).sum()]
                if len(scores)
                else [None] * 4
            )
            rows.append((code, name.decode(), len(scores), *stats))
        return records(rows, "code class_name n_rows m0 m1 m2 spread")

    def score_density_grid(self):
        binned = zip(
            np.floor(self.scores[:, :2] / 0.5).astype(int).tolist(),
            get_field_values(self.observations, "label"),
        )
        rows = []
        for cell, members in group_by_key(
            binned, lambda member: tuple(member[0])
        ).items():
            counts = Counter(
                self.codes[label] for _, label in members if label in self.codes
            )
            top_code = min(counts, key=lambda code: (-counts[code], code), default=None)
            rows.append((*cell, len(members), top_code, counts[top_code]))
        return records(rows, "cell_x cell_y n_rows top_code top_rows")

    def site_subspace_agreement(self):
        site_rows = (
            (site, self.by_site.get(site.site_id, [])) for site in self.table("sites")
        )
        rows = (
            (site.site_id, site.site_name, len(rows), agreement(rows, self.rows))
            for site, rows in site_rows
        )
        return records(rows, "site_id site_name n_rows agreement")

    def monthly_drift(self):
        timestamped = (row for row in self.observations if row.measured_at)
        by_month = group_by_key(
            timestamped, lambda row: row.measured_at.date().replace(day=1)
        )
        rows = []
        for month, month_rows in by_month.items():
            current = matrix(month_rows)
            previous = matrix(by_month.get((month - timedelta(1)).replace(day=1), []))
            metrics = [None] * 3
            if agreement(current, previous) is not None:
                shift = np.linalg.norm(current.mean(axis=0) - previous.mean(axis=0))
                metrics = [
                    shift,
                    agreement(current, previous),
                    np.sum(
                        formulas.compute_projection_residuals(current, previous) ** 2
                    )
                    / len(current),
                ]
            rows.append((month, len(current), *metrics))
        return records(rows, "month n_rows mean_shift agreement mean_sq_residual")

    def classify_by_class_models(self):
        actual = [self.codes.get(row.label) for row in self.observations]
        class_scores = {}
        for code in sorted(set(actual) - {None}):
            rows = self.rows[np.array(actual) == code]
            covariance, noise = formulas.smoothed_covariance(rows, 3)
            if noise > 1e-9:
                class_scores[code] = np.log(len(rows)) + formulas.log_density(
                    self.rows, rows.mean(axis=0), covariance
                )
        logits = np.array(list(class_scores.values()))
        predicted = np.array(list(class_scores))[logits.argmax(0)]
        posterior = np.exp(logits.max(0) - np.logaddexp.reduce(logits))
        return make_pandas_df(
            obs_id=self.ids, actual=actual, predicted=predicted, posterior=posterior
        )

    def nearest_reduced_rows(self):
        pairs = []
        for i, point in enumerate(self.scores):
            neighbours = [
                j
                for j in formulas.argsort_by_distance(self.scores, point)[:6]
                if j != i
            ][:5]
            for rank, j in enumerate(neighbours, 1):
                sq_distance, full_sq_distance = (
                    np.sum((space[i] - space[j]) ** 2)
                    for space in (self.scores, self.rows)
                )
                pairs.append(
                    (self.ids[i], rank, self.ids[j], sq_distance, full_sq_distance)
                )
        return records(pairs, "obs_id rank neighbor_id sq_distance full_sq_distance")

    def feature_reconstruction_error(self):
        centred = self.levels - self.levels.mean(axis=0)
        components = formulas.fit(self.levels, 3).components
        non_constant = np.ptp(self.levels, axis=0) > 0
        variance = self.levels.var(axis=0)
        residual_variance = non_constant * np.mean(
            (centred - centred @ components @ np.linalg.pinv(components)) ** 2, axis=0
        )
        residual_ratio = residual_variance / np.where(non_constant, variance, np.nan)
        return make_pandas_df(
            feature=range(4096),
            variance=variance,
            lost_variance=residual_variance,
            lost_share=residual_ratio,
        )

    def downdate_model(self):
        withdrawn_ids = set(
            get_field_values(self.table("withdrawals"), "specimen_id")
        ) - {None}
        rows = matrix(
            [row for row in self.observations if row.specimen_id not in withdrawn_ids]
        )
        fit = formulas.fit(rows, 3)
        counts = {"n_rows": len(rows), "n_removed": len(self.rows) - len(rows)}
        return make_pandas_df(
            feature=range(16),
            mean=rows.mean(axis=0),
            c=fit.components,
            noise_variance=fit.noise,
            **counts,
        )

    def align_models(self):
        target = formulas.axes(self.rows) * np.sqrt(
            formulas.compute_spectrum(self.rows)[0][:3]
        )
        aligned = []
        for model in self.table("site_models"):
            if is_complete_matrix(model.components, 16):
                u, singular_values, vt = np.linalg.svd(
                    np.transpose(model.components) @ target, full_matrices=False
                )
                rotated = model.components @ u @ vt
                metrics = len(u), np.linalg.norm(rotated - target) / np.linalg.norm(
                    target
                )
                if singular_values.min() > 1e-9:
                    aligned += [
                        (model.model_id, j, model.site_id, *row, *metrics)
                        for j, row in enumerate(rotated)
                    ]
        return records(aligned, "model_id feature site_id a0 a1 a2 dim residual")

    def reduce_documents(self):
        docs = self.table("documents")
        runs = (groupby(doc.text or "", str.isalpha) for doc in docs)
        term_freqs = [
            Counter("".join(run).lower() for is_term, run in doc_runs if is_term)
            for doc_runs in runs
        ]
        doc_freqs = Counter(term for tf in term_freqs for term in tf)
        terms = sorted(
            term for term, count in doc_freqs.items() if 1000 * count >= len(docs)
        )
        counts = np.zeros((len(docs), len(terms) + 1))
        term_indices = defaultdict(lambda: -1, zip(terms, range(len(terms))))
        for row, tf in zip(counts, term_freqs):
            row[[term_indices[term] for term in tf]] = list(tf.values())
        tfidf = counts[:, :-1] * np.log([len(docs) / doc_freqs[term] for term in terms])
        tfidf /= np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
        n_terms = np.count_nonzero(counts[:, :-1], axis=1)
        return make_pandas_df(
            doc_id=get_field_values(docs, "doc_id"),
            n_terms=n_terms,
            c=tfidf @ formulas.fit(tfidf, 3).components,
        )

    def compress_wide_profiles(self):
        eigenvalues, axes = formulas.compute_spectrum(self.levels)
        basis = axes[:, :8][:, eigenvalues[:8] > 1e-6]
        mean = self.levels.mean(axis=0)
        errors = mean + (self.levels - mean) @ basis @ basis.T - self.levels
        patched = np.abs(errors) > 10
        errors[patched] = 0
        metrics = {
            "max_error": np.abs(errors).max(axis=1),
            "sq_error": (errors**2).sum(axis=1),
        }
        return make_pandas_df(
            profile_id=get_field_values(self.profiles, "profile_id"),
            n_patched=patched.sum(axis=1),
            restored_sum=(self.levels + errors).sum(axis=1),
            **{name: metric * (metric >= 1e-6) for name, metric in metrics.items()},
        )

    def fit_wide_by_class(self):
        results = []
        for code, profiles in group_by_key(
            self.profiles, lambda row: self.codes.get(row.label)
        ).items():
            if (
                code is not None
                and formulas.rank(rows := matrix(profiles, "levels")) > 2
            ):
                fit = formulas.fit(rows, 2, steps=10)
                results += [
                    (code, j, *row, len(rows), fit.noise)
                    for j, row in enumerate(fit.components)
                ]
        return records(results, "code feature c0 c1 n_rows noise_variance")
