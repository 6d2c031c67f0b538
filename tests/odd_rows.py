"""Edge-case rows for every input table. All are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import datetime
from itertools import count

NOON = datetime(2023, 5, 31, 12)
LATER = datetime(2023, 7, 1, 0, 0, 0, 1)

TEXTS = [
    None,
    "",
    " \t\r\n",
    "\u00a0",
    "JAIL",
    "conﬁnement ﬁve days, five days",
    "📎📎📎📎📎📎📎📎📎 ab 30 days 𝐀𝐀𝐀𝐀𝐀𝐀𝐀𝐀𝐀𝐀𝐀𝐀 2 years 𝐀two weeks",
    "ßusp ３０ days 通訳 7\u00a0days İΣ ΑΣ",
    'say "hi", back\\slash\r\nline\rfeed\n \x00 \\N end ',
    "JAIL"
    + " " * 20_000
    + "x"
    + "-" * 20_000
    + "30 DAYS"
    + ", " * 10_000
    + "4 HOURS PROBATION",
    "PROBATION "
    + "7" * 3000
    + " YEARS; 1000000000 MONTHS; 999999999 WEEKS; 0000000000012 YEARS",
    "; ".join(f"JAIL {days} DAYS" for days in range(600)),
    "${env:HOME} 1 YEARAND 2 MONTHS GRAND 3 DAYS AND_ AND",
]
FRAGMENTS = (
    *"11 11 11 29 29 0 5 05 39 40 180 1.5 1234567 two Twenty four ninety-nine eleven often sixteen".split(),
    *"Y YRS years M MOS MILES W WKS D DAYS DA H HRS AND and JAIL prob Susp CONF é ３ 📎 ﬁ _ $ . ; ( & + ,".split(),
    *("-", "-", "/", "/", "\n", "\u00a0", " - - - - - "),
    *[" "] * 25,
)

CELLS = [
    *(
        None,
        "",
        " \n",
        "None",
        " nan ",
        "<NA>",
        "NaN",
        "null",
        "[]",
        "''",
        '"None"',
        "'[]'",
        "\u00a0[{}]\u00a0",
    ),
    *(
        "True",
        "17",
        "{}",
        "[1]",
        "[None]",
        "['a']",
        "['']",
        "[[]]",
        "[{}, 1]",
        "[{}, None]",
        "[{},]",
    ),
    *("[{}] x", "[{}]]", "[{'labels': ['A'-]}]", "[{'labels': [}'A'], 'end': 1}]"),
    *(
        "[{}], [{}]",
        '[], [{"_seal": 0}]]',
        "[{'start': 1",
        "[{'start': Infinity}]",
        "[{'a': Nonesuch}]",
        "[{'a': 01}]",
    ),
    "__import__('os').getcwd()",
    json.dumps(json.dumps("[{}]")),
    "[{'start': <NA>, 'end': nan, 'labels': []}, {}]",
    "[{'start': 0.0, 'end': 4e0, 'labels': ['tenant', 'None'], 'done': True, 'more': {'a': [False]}}]",
    r"""[{'text': 'it\'s "nan" \\x41', "end": 4, 'start': 0, 'labels': ["A\xa0é\'<NA>"]}]""",
    "[{'start': '0', 'end': true, 'labels': 'CONFINEMENT'}, {'start': 2.5, 'end': 3000000000, 'labels': [7, 'A']}]",
    "[{'start': [0], 'end': {'a': 1}, 'labels': [['A']]}, {'start': 9, 'start': -1, 'End': 3, 'labels': [None]}]",
    repr(
        repr(
            [
                {
                    "start": 5,
                    "end": 12,
                    "labels": ["INCARCERATION"],
                    "text": "a'b\"c\n\xa0",
                }
            ]
        )
    ),
]

TASK = {
    "data": {"Source": "s", "Data": "JAIL é"},
    "annotations": [{"result": [{"value": {"start": 0, "end": 4}}]}],
}
FILES = {
    "reordered.csv": '\ufeff\r\n"label",x,"Text",Source\r\n[],1,"a,""b""\r\n\nc\\",\r\n\r\n"",, pad ,""\r\n[{}]',
    "ragged.csv": 'Source,Text,label\ns,5" nail,[],surplus\n \n,\n"open,to the end\n',
    "_hidden name:100%+[1].csv": "Source,Text,label\ns,t,[]\n",
    "../escape.csv": "End Offset,Text,Begin Offset\n12.0,t,-3\n2.5,,n/a\n3000000000,t\n",
    "header_only.csv": "Source,Text,label",
    "lower_case.csv": "source,text,label\ns,t,[]\n",
    "mark_only.csv": "\ufeff",
    "blank.csv": " \r\n\u00a0",
    "nothing.json": None,
    "shouting.CSV": "Source,Text,label\ns,t,[]\n",
    "sparse.json": json.dumps(
        [
            {},
            {"data": None, "annotations": [None, {"result": [None, {"value": {}}]}]},
            TASK,
        ]
    ),
    "cut.json": json.dumps([TASK, TASK])[:-9],
    "trailing.json": json.dumps([TASK]) + " []",
    "stray.json": '[{"annotations": [{}-]}]',
    "object.json": json.dumps(TASK),
    "mixed.json": json.dumps([TASK, None]),
    "strings.json": '["{}"]',
    "literal.json": repr([TASK]),
    "long_number.json": json.dumps([TASK | {"unused": 10**1500}]),
    "quoted_header.csv": '"a\nb","Source"x,Source,"Text",label\n1,2,s,"t"u,[]\n""\n',
    "wide.csv": f"{'x,' * 30_000}Source,Text,label\n{',' * 30_000}s,t,[]\n",
}


def span(start, end, *labels):
    return {"start": start, "end": end, "labels": list(labels)}


SPAN_LISTS = [
    None,
    [],
    [
        None,
        span(None, 4, "SENTENCE"),
        span(0, 4),
        span(0, 4, None, "SENTENCE"),
        {"start": 0, "end": 4, "labels": None},
    ],
    [
        span(-1, 4, "PROBATION"),
        span(4, 4, "PROBATION"),
        span(7, 5, "PROBATION"),
        span(5, 2**31 - 1, "PROBATION"),
    ],
    [
        span(4, 5, "SENTENCE"),
        span(6, 10, "CONFINEMENT_DURATION"),
        span(5, 12, "PROBATION_DURATION"),
        span(0, 1, ""),
    ],
]


def _generate_random_texts(rng, num_texts):
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25)))
        for _ in range(num_texts)
    ]


def _generate_random_spans(rng, text):
    starts = [rng.randrange(len(text)) for _ in range(rng.randrange(8))]
    labels = (
        "CONFINEMENT",
        "CONFINEMENT_DURATION",
        "PROBATION_DURATION",
        "INCARCERATION",
    )
    return [
        span(start, start + rng.randrange(12), rng.choice(labels)) for start in starts
    ]


def _generate_feed_rows(rng, ids):
    versions = [
        ("tie", "a", "JAIL 1 DAY", NOON),
        ("tie", "b", "PROB 2 DAYS", NOON),
        ("late", "a", None, LATER),
        ("late", "a", "JAIL 3 DAYS", NOON),
        ("undated", None, "SUSP 4 DAYS", NOON),
        ("undated", "a", "JAIL 5 DAYS", None),
        ("micro", "a", "JAIL 6 DAYS", LATER),
        ("micro", "a", "JAIL 6 DAYS", LATER.replace(microsecond=2)),
        *[
            (None, None, "JAIL 7 DAYS", NOON),
            (None, "", "JAIL 7 DAYS", NOON),
            ("", None, "JAIL 7 DAYS", NOON),
        ]
        * 2,
    ]
    versions += [
        (f"odd-{index}", "odd", text, NOON)
        for index, text in enumerate(TEXTS + _generate_random_texts(rng, 3000))
    ]
    columns = ("row_id", "sentence_id", "source", "text", "filed_at", "received_at")
    return [
        dict(zip(columns, (next(ids), *version, LATER), strict=True))
        for version in versions
    ]


def _generate_proposals(rng, documents):
    for experiment, step in (
        ("007", 100),
        ("007", 200),
        ("007", 20_000),
        ("007", 20_001),
        ("", 1),
        ("a/b c", 1),
    ):
        for document in documents:
            for gold_span in filter(None, document["spans"] or []):
                end = (
                    gold_span["end"] if rng.random() < 0.7 else rng.choice([None, 3, 9])
                )
                label = (
                    (gold_span["labels"] or [None])[0]
                    if rng.random() < 0.7
                    else "confinement"
                )
                entity = {
                    "doc_id": document["doc_id"],
                    "span_start": gold_span["start"],
                    "span_end": end,
                    "label": label,
                }
                yield from [
                    {"experiment": experiment, "step": step, **entity}
                ] * rng.randrange(3)
    for doc_id in (None, -1):
        yield {
            "doc_id": doc_id,
            "experiment": "unscored",
            "step": 1,
            "span_start": 0,
            "span_end": 1,
            "label": "A",
        }


def build_edge_case_rows():
    """Return the edge-case rows to add to each table, keyed by table name."""
    rng, ids = random.Random(0), count(9_000_000_000)
    annotated_texts = [
        (text, spans)
        for text in (None, "", " ", "JAIL 30 DAYS", *TEXTS[5:9])
        for spans in SPAN_LISTS
    ]
    annotated_texts += [
        (text, _generate_random_spans(rng, text))
        for text in _generate_random_texts(rng, 200)
    ]
    documents = [
        {
            "doc_id": next(ids),
            "split": split,
            "source": rng.choice([None, "", " a"]),
            "text": text,
            "spans": spans,
        }
        for text, spans in annotated_texts
        for split in ("test", rng.choice(["train", "train", "Train", None]))
    ]
    three_token_doc_id = next(
        document["doc_id"]
        for document in documents
        if document["text"] == "JAIL 30 DAYS"
    )
    tag_choices = ("O", None, "B-", "I-", "b-A", "B-A", "I-A", "I-A", "I-B", "B-I-A")
    label_mappings = [
        ("CONFINEMENT", "it's ${x}"),
        ("PROBATION", "a"),
        ("PROBATION", "A"),
        (None, "b"),
        ("A", "a"),
    ]
    return {
        "sentence_texts": _generate_feed_rows(rng, ids),
        "span_rows": [
            {
                "row_id": next(ids),
                "file_name": "odd.csv",
                "source": None,
                "text": "JAIL 30 DAYS",
                "label": cell,
            }
            for cell in CELLS
        ],
        "annotation_tasks": [
            {
                "row_id": next(ids),
                "file_name": f"odd_{rng.randrange(6)}.json",
                "task_id": rng.choice([None, *range(30)]),
                "updated_at": rng.choice([None, NOON, LATER]),
                "data": None if text is None else {"source": "", "data": text},
                "annotations": spans
                and [
                    None,
                    {"result": None},
                    *[{"result": [{"value": value} for value in spans]}] * 2,
                ],
            }
            for text, spans in annotated_texts
        ],
        "offset_rows": [
            {
                "row_id": next(ids),
                "file_name": "odd.csv",
                "text": text,
                "begin_offset": begin,
                "end_offset": end,
            }
            for text in TEXTS[:9]
            for begin, end in ((None, 2), (0, 1), (2, 1), (9, 14), (-1, 3))
        ],
        "export_files": [
            {"file_name": name, "content": content} for name, content in FILES.items()
        ],
        "dataset_docs": documents,
        "predicted_spans": list(_generate_proposals(rng, documents)),
        "predicted_tags": [
            {
                "doc_id": doc_id,
                "experiment": f"run_{run % 40}",
                "tags": rng.choices(tag_choices, k=length),
            }
            for run in range(80)
            for doc_id, length in (
                (three_token_doc_id, 3),
                (three_token_doc_id, 2),
                (three_token_doc_id, 4),
                (None, 3),
                (-1, 3),
            )
        ],
        "tagger_model": [],
        "word_vectors": [
            {"word": "📎", "vector": [None, 3.0, 4.0]},
            {"word": "通訳", "vector": []},
        ],
        "dataset_settings": [
            {
                "dataset_name": "not_a_number",
                "train_proportion": float("nan"),
                "stratify_column": "Source",
            },
            {
                "dataset_name": "lower_case",
                "train_proportion": 0.5,
                "stratify_column": "source",
            },
            {
                "dataset_name": "../it's {odd}",
                "train_proportion": 0.35,
                "stratify_column": "label",
                "label_list": ["it's ${x}", None, "a", "A"],
                "csv_map_labels": [
                    None,
                    *(
                        {"old_label": old, "new_label": new}
                        for old, new in label_mappings
                    ),
                ],
            },
        ],
        "documents": [
            {"doc_id": next(ids), "source": source, "lang": None}
            for source in (None, "") * 15
        ],
    }
