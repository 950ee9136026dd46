"""Small synthetic versions of all tables, with deliberately dirty data for edge-case tests.

Rows are shuffled across files, IDs have gaps and both signs, and one skewed key holds a third of the rows.
"""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_low_rank_rows

NAN, INF = float("nan"), float("inf")
YEAR_START = datetime(2024, 1, 1)
CLASS_CODES = {"Zeta": 0, "Ärm": 3, "alpha": 1, "unused": 2, "far": 40, "rare": 7}
EDGE_CASE_LABELS = [
    None,
    b"",
    b"zeta",
    b"Zeta ",
    "Ärm".encode(),
    b"\xc4rm",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"x" * 900,
]

INVALID_FIELDS = [
    "",
    " ",
    "nan",
    "-Inf",
    "+INFINITY",
    "1e999",
    "7d",
    "0x1p3",
    "1_0",
    '"8"',
    "٣",
    "1 2",
    ".",
    "1e",
    "-",
]
EDGE_CASE_NUMBERS = [".5", "5.", "+2", "1E1", " \t3 ", "-0", "2e-400", "007", "\r4"]


def write_edge_case_tables(output_dir):
    rng = np.random.default_rng(7)
    sparse_rows, sparse_entries = _make_sparse_tables(rng)
    tables = {
        "observations": _make_observations(rng),
        "wide_profiles": _make_wide_profiles(rng),
        "matrix_lines": _make_matrix_lines(rng),
        "arff_lines": _make_arff_lines(rng),
        "sparse_rows": sparse_rows,
        "sparse_entries": sparse_entries,
        "batch_sums": _make_batch_sums(rng),
        "site_models": _make_site_models(rng),
        "embeddings": _make_embeddings(),
        "lineitem": _make_lineitem(rng),
        "class_codes": pa.table(
            {
                "class_name": list(CLASS_CODES),
                "code": pa.array(CLASS_CODES.values(), pa.int32()),
            }
        ),
        "sites": pa.table(
            {
                "site_id": [1, 2, 3, 5, 6, 7, 99],
                "site_name": ["a", "a", None, "b", "c", "d", "idle"],
            }
        ),
        "withdrawals": _make_withdrawals(),
        "documents": _make_documents(),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )


def _ids(count):
    return [(index - count // 3) * 3_000_000_019 for index in range(count)]


def _inject_invalid_vectors(rows):
    """Replace the first seven vectors with one example of each kind of invalid vector."""
    valid = rows[0]
    rows[:7] = [
        None,
        [],
        valid[:-1],
        valid + valid,
        [None, *valid[1:]],
        [*valid[:-1], NAN],
        [-INF, INF, *valid[2:]],
    ]
    return rows


def _make_observations(rng):
    count = 900
    classes = rng.choice(["Zeta", "Ärm", "alpha", "far"], count)
    rows = (
        make_low_rank_rows(count, 16, (6, 4, 2.5), 0.5, seed=1)
        + 3 * np.eye(41, 16)[[CLASS_CODES[name] for name in classes]]
    )
    rows[:, 5] += 1e6
    rows[20:24, 2] += 60
    site_ids = rng.choice([1, 1, 2, 3, 4, None], count).tolist()
    site_ids[30:40], rows[30:40] = [5] * 10, rows[30]
    site_ids[40:45] = [6, 6, 6, 6, 7]
    features = _inject_invalid_vectors(rows.round(3).tolist())
    features[7] = [None] * 16
    for index in range(100, 220):
        features[index] = [
            None if rng.random() < 0.2 else value for value in features[index]
        ]
    days = rng.choice([*range(-20, 60), *range(91, 150)], count)
    measured_at = [
        YEAR_START + timedelta(int(day), hours=int(rng.choice([0, 0, 9, 23])))
        for day in days
    ]
    measured_at[50] = YEAR_START + timedelta(160)
    delays = [
        timedelta(minutes=5),
        timedelta(1),
        timedelta(1, microseconds=1),
        timedelta(40),
        timedelta(-1),
    ]
    received_at = [
        timestamp + delays[index % 5] for index, timestamp in enumerate(measured_at)
    ]
    measured_at[60:65] = [None] * 5
    labels = [name.encode() for name in classes]
    labels[300 : 300 + 3 * len(EDGE_CASE_LABELS)] = EDGE_CASE_LABELS * 3
    labels[400:402] = [b"rare"] * 2
    specimen_ids = [
        11 if index % 3 == 0 else None if index % 50 == 1 else index // 2 - 99
        for index in range(count)
    ]
    return pa.table(
        {
            "obs_id": _ids(count),
            "specimen_id": specimen_ids,
            "site_id": site_ids,
            "measured_at": measured_at,
            "received_at": received_at,
            "label": labels,
            "features": features,
        }
    )


def _make_wide_profiles(rng):
    count = 60
    classes = rng.choice(["Zeta", "Ärm", "alpha"], count)
    rows = make_low_rank_rows(count, 4096, (900, 500, 300, 150), 2.0, seed=2)
    rows += 8 * rng.normal(size=(4, 4096))[[CLASS_CODES[name] for name in classes]]
    rows[:, :9], rows[-2:] = 0, rows[-3]
    labels = [name.encode() for name in classes]
    labels[10 : 10 + len(EDGE_CASE_LABELS)] = EDGE_CASE_LABELS
    levels = pa.array(
        _inject_invalid_vectors(rows.round().tolist()), pa.list_(pa.float32())
    )
    return pa.table(
        {
            "profile_id": _ids(count),
            "site_id": [1] * count,
            "label": labels,
            "levels": levels,
        }
    )


def _make_line_table(rng, lines_by_file):
    """Build a table of randomly interleaved lines, preserving the order within each file."""
    file_names = [name for name, lines in lines_by_file.items() for _ in lines]
    file_names[50:] = rng.permutation(file_names[50:]).tolist()
    line_iterators = {name: iter(lines) for name, lines in lines_by_file.items()}
    lines = [next(line_iterators[name]) for name in file_names]
    return pa.table(
        {"line_id": _ids(len(file_names)), "file_name": file_names, "line": lines}
    )


def _make_matrix_lines(rng):
    def make_lines(count, width, seed):
        rows = make_low_rank_rows(count, width, (9, 5, 2), 0.4, seed).round(3)
        rows[:, -2] += 20_000
        rows[:, -1] = 0.1
        return [",".join(map(repr, row)) for row in rows.tolist()]

    valid_lines = make_lines(200, 12, 3)
    suffix = valid_lines[0].partition(",")[2]
    edge_cases = [f"{field},{suffix}" for field in INVALID_FIELDS + EDGE_CASE_NUMBERS]
    edge_cases += [
        "",
        " \t\r",
        f"{valid_lines[1]},",
        f"{suffix},junk,nan",
        valid_lines[2].replace(",", ";"),
        ",".join(["1.5"] * 30_000),
    ]
    return _make_line_table(
        rng,
        {
            "main.txt": ["a,b,c"] * 40
            + valid_lines[:100]
            + edge_cases
            + valid_lines[100:],
            "crlf 100% [é]=#?.txt": [line + "\r" for line in make_lines(60, 12, 3)],
            "_sub/narrow:1.txt": make_lines(30, 10, 4) + make_lines(3, 12, 3),
            "constant.txt": [valid_lines[5]] * 12,
            "three rows.txt": make_lines(3, 12, 3),
            "starts long.txt": [edge_cases[-1], *valid_lines[:9]],
            "12": ["no numbers", ""],
            "": ["1", "2"],
        },
    )


def _make_arff_lines(rng):
    attr_names = ["a", "'b c'", '"índice"', "D", "'e'", "f", "g", "'it\"s'"]
    numeric_attrs = [f"@attribute {name} real" for name in attr_names]
    class_attr = "@attribute class { screen_clear, screen_flagged}"

    def make_rows(count, template="{numbers},{label}"):
        is_flagged = rng.random(count) < 0.4
        features = (
            make_low_rank_rows(count, 8, (3, 2, 1.5), 1.0, seed=5) % 7
            + 3 * is_flagged[:, None]
        )
        features *= [1, 30, 1, 0.01, 1, 1, 5, 1]
        labels = np.where(is_flagged, "screen_flagged", "screen_clear")
        return [
            template.format(numbers=",".join(map(repr, row)), label=label)
            for row, label in zip(features.round(3).tolist(), labels)
        ]

    numeric_fields = "0,1,2,0,4,5,6,7"
    edge_cases = [
        f"{field},1,2,0,4,5,6,7,screen_clear"
        for field in INVALID_FIELDS + EDGE_CASE_NUMBERS + ["?", " ? ", "'?'"]
    ]
    edge_cases += [
        f"{numeric_fields},{label}"
        for label in ("?", "Screen_clear", "", "'screen_clear", "'?'", "screen_clear,1")
    ]
    edge_cases += [numeric_fields, "", "\r", " % 1,2", "@data", class_attr]
    preamble = ["% @data", "% @attribute x real", "@relation r"]
    mixed_case_lines = [
        line.replace("@attribute ", "\t@ATTRIBUTE\t").replace(" real", " Integer")
        for line in numeric_attrs
    ]
    mixed_case_lines += [
        '@Attribute "class"{\'screen_flagged\',"unsure" ,screen_clear}',
        " @DATA ",
        f"{numeric_fields},unsure",
    ]
    return _make_line_table(
        rng,
        {
            "main.arff": [
                *preamble,
                *numeric_attrs,
                class_attr,
                "@data",
                *make_rows(150),
                *edge_cases,
            ],
            "crlf é.arff": [
                line + "\r"
                for line in mixed_case_lines + make_rows(50, "{numbers}, '{label}'")
            ],
            "class first.arff": [
                class_attr,
                *numeric_attrs,
                "@data",
                *make_rows(20, "{label},{numbers}"),
            ],
            "extra.arff": [
                *numeric_attrs,
                class_attr,
                "@attribute shade {1,2}",
                "@data",
                *make_rows(20, "{numbers},{label},2"),
            ],
            "one label.arff": [
                *numeric_attrs,
                "@attribute class {screen_clear}",
                "@data",
                *make_rows(20),
            ],
            "no data.arff": [*numeric_attrs, class_attr, "@database", *make_rows(5)],
            "no rows.arff": [*numeric_attrs, class_attr, "@data"],
            "no class.arff": ["@attribute class numeric", "@data", "1", "?", "0"],
            "lone.arff": ["@attribute 'only {once}' real", "@data", "4"],
            "no header.arff": ["@data", "1"],
            "prose.arff": ["nothing here"],
        },
    )


def _make_sparse_tables(rng):
    row_ids = _ids(120)
    entries = [
        (int(row_id), int(rng.zipf(1.3) * 37 % 25_000), float(rng.integers(1, 9) / 4))
        for row_id in rng.choice(row_ids[10:], 1200)
    ]
    entries += [
        (row_ids[10], int(feature), 0.25)
        for feature in rng.integers(24_900, 25_000, 600)
    ]
    entries += [
        (row_ids[0], 5, 2.0),
        (row_ids[0], 5, -2.0),
        (row_ids[1], 6, 0.0),
        (row_ids[2], 0, 1.0),
    ]
    entries += [
        (None, 1, 1.0),
        (row_ids[3], None, 1.0),
        (row_ids[3], 1, None),
        (12345, 1, 1.0),
    ]
    entries += [
        (row_ids[3], -1, 1.0),
        (row_ids[3], 25_000, 1.0),
        (row_ids[3], 37, NAN),
        (row_ids[3], 37, -INF),
    ]
    entry_row_ids, features, values = zip(*entries)
    return (
        pa.table({"row_id": row_ids, "site_id": [1] * len(row_ids)}),
        pa.table(
            {
                "row_id": entry_row_ids,
                "feature": pa.array(features, pa.int32()),
                "value": values,
            }
        ),
    )


def _make_batch_sums(rng):
    batches = [
        {
            "batch_id": batch_id,
            "site_id": [1, 1, 2, 3, None][batch_id % 5],
            "n_rows": len(rows),
            "totals": rows.sum(axis=0).tolist(),
            "products": (rows.T @ rows + rng.normal(size=(6, 6)) / 100).tolist(),
        }
        for batch_id, rows in enumerate(
            np.array_split(make_low_rank_rows(300, 6, seed=6), 40)
        )
    ]
    gram = batches[0]["products"]
    invalid_overrides = [
        {"n_rows": 0},
        {"n_rows": None},
        {"n_rows": -3},
        {"totals": None},
        {"totals": [NAN] * 6},
    ]
    invalid_products = [
        None,
        [],
        gram[:5],
        [None, *gram[1:]],
        [[None] * 6, *gram[1:]],
        [[1.0] * 5, [1.0] * 7, *gram[2:]],
    ]
    for batch, overrides in zip(
        batches,
        invalid_overrides + [{"products": products} for products in invalid_products],
    ):
        batch.update(overrides)
    batches.append(
        {
            "batch_id": -1,
            "site_id": 4,
            "n_rows": 3,
            "totals": [0.3] * 6,
            "products": [[0.03] * 6] * 6,
        }
    )
    return pa.Table.from_pylist(batches + batches[::4] + [batches[20]] * 25)


def _make_site_models(rng):
    def make_model(site_id, day, dim=3, **overrides):
        return {
            "site_id": site_id,
            "valid_from": YEAR_START + timedelta(day),
            "means": (rng.normal(size=16) + 1e6 * np.eye(16)[5]).tolist(),
            "components": rng.normal(size=(16, dim)).tolist(),
            "noise_variance": float(rng.uniform(0.1, 2)),
        } | overrides

    models = [make_model(1, day, dim=1 + day % 3) for day in range(0, 140, 2)]
    models += [
        make_model(2, 10),
        make_model(2, 10, dim=2),
        make_model(2, 10),
        make_model(2, 900),
    ]
    models += [make_model(5, -50), make_model(6, -50), make_model(8, 0)]
    models += [
        make_model(3, 0),
        make_model(3, 20, means=None),
        make_model(3, 25, means=[0.0] * 15),
        make_model(4, 0, noise_variance=None),
    ]
    models += [
        make_model(3, 30 + day, noise_variance=noise)
        for day, noise in enumerate([0.0, -1.0, NAN, INF])
    ]
    row = [1.0, 2.0]
    invalid_components = [
        None,
        [],
        [row] * 15,
        [[]] * 16,
        [row] * 15 + [[1.0]],
        [None] + [row] * 15,
        [row] * 15 + [[1.0, NAN]],
    ]
    models += [
        make_model(3, 40 + day, components=components)
        for day, components in enumerate(invalid_components)
    ]
    return pa.Table.from_pylist(models).add_column(
        0, "model_id", pa.array(rng.permutation(len(models)))
    )


def _make_embeddings():
    embeddings = pa.array(
        _inject_invalid_vectors(make_low_rank_rows(90, 64, seed=8).tolist()),
        pa.list_(pa.float32()),
    )
    return pa.table(
        {
            "vec_id": _ids(90),
            "embedding": embeddings,
            "label": pa.array([1, None, 3] * 30, pa.int32()),
        }
    )


def _make_lineitem(rng):
    quantity, price, discount = (
        make_low_rank_rows(100, 3, seed=9) * [1, 1e5, 1e-4]
    ).T.tolist()
    quantity[0], price[1], discount[2] = None, NAN, INF
    table = pa.table(
        {
            "l_orderkey": rng.integers(0, 20, 100),
            "l_linenumber": pa.array([1, 2, None, 1] * 25, pa.int32()),
            "l_quantity": quantity,
            "l_extendedprice": price,
            "l_discount": discount,
            "l_tax": [0.07] * 100,
        }
    )
    return pa.concat_tables([table, table.slice(50, 10)])


def _make_withdrawals():
    specimen_ids = [11] * 20 + [None, 10**9, *range(-95, -40), -95]
    requested_at = [None] + [YEAR_START] * (len(specimen_ids) - 1)
    return pa.table(
        {
            "withdrawal_id": _ids(len(specimen_ids)),
            "specimen_id": specimen_ids,
            "requested_at": requested_at,
        }
    )


def _make_documents():
    rng = np.random.default_rng(10)
    words = "İstanbul ΟΔΟΣ οδος Straße STRASSE é e\u0301 漢字 x1y a_b it's ǅ Ⅷ ½ \uff41 \U00010400 the THE The".split()
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(70)]
    texts += [None, "", "12 34", texts[0], texts[0], "the " * 50_000]
    return pa.table({"doc_id": _ids(len(texts)), "text": texts})
