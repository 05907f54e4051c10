"""Generators for small synthetic tables with many nulls, ties, duplicates and orphaned foreign keys."""

import json
import random
from datetime import timedelta

from tests.support.tables import at, make_image_file_row, write_tables

_WORDS = [
    None,
    "",
    " ",
    "x",
    "X",
    "x a",
    " net\t",
    "\x1ftotal",
    '"q"',
    "a\r\nb",
    "😀😀😀😀😀",
    "[1,5]",
]
_WORDS += ["Region", "Amount", "$1,005.50", "(2.00)"]


def _random_boundary_timestamp(rng):
    """Return a timestamp within one microsecond of a month or load boundary."""
    return rng.choice([at(1, 15), at(2), at(2, 15), at(3)]) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _generate_model_output(rng):
    boxes, tokens, predictions = [], [], []
    for table_number in range(150):
        key = divmod(table_number, 3)
        engagement_id = _maybe_null(rng, rng.randrange(6))
        for det_idx in range(rng.randrange(14)):
            label_id = rng.choice([0, 1, 1, 2, 2, 3, 4, 5])
            score = rng.choice([0.6, 0.7, 0.95])
            boxes.append(
                (
                    *key,
                    det_idx,
                    label_id,
                    score,
                    *(rng.randrange(90, 130) / 2 for _ in range(4)),
                )
            )
        for position in rng.sample(range(75), rng.choice([0, 20, 40])):
            ocr_values = (
                rng.choice(_WORDS),
                rng.choice([None, -1, 0, 59, 60]),
                engagement_id,
                _random_boundary_timestamp(rng),
            )
            tokens.append(
                (*key, position // 15, position // 3 % 5, position % 3, *ocr_values)
            )
    for image_id in range(5, 55):
        logits = [
            [rng.choice([-900.0, 0.0, 2.0, 900.0]) for _ in range(3)]
            for _ in range(rng.randrange(6))
        ]
        normalized_boxes = [
            [rng.randrange(-2, 12) / 8 for _ in range(4)] for _ in logits
        ]
        predictions.append(
            (
                image_id,
                100,
                36,
                _maybe_null(rng, logits),
                _maybe_null(rng, normalized_boxes),
                _random_boundary_timestamp(rng),
            )
        )
    tables = {
        "structure_boxes": boxes,
        "ocr_tokens": tokens,
        "page_predictions": predictions,
    }
    return {name: rows + rows[::4] for name, rows in tables.items()}


def _files(rng):
    folders = [
        "",
        "scans/",
        "scans/",
        "Scans/",
        "photos/",
        "photos/a=b/",
        "x/photos/c d/",
        "photos/_e/",
        ".f/",
    ]
    for image_id in range(50):
        prefix = rng.choice(["", "", "_", "%20+:"])
        suffix = rng.choice([".jpg", ".jpg", ".jpg", ".JPG"])
        overrides = {
            "arrived_at": _random_boundary_timestamp(rng),
            "modification_time": _random_boundary_timestamp(rng),
        }
        overrides["engagement_id"] = _maybe_null(rng, rng.randrange(9))
        path = f"{rng.choice(folders)}{prefix}{image_id}{suffix}"
        yield make_image_file_row(image_id, path, b"x" * rng.randrange(5), **overrides)


def _generate_feeds(rng):
    def make_staging_rows(make_values):
        rows = (
            [
                rng.randrange(-1, 25),
                *make_values(),
                _random_boundary_timestamp(rng),
                _random_boundary_timestamp(rng),
            ]
            for _ in range(70)
        )
        return [
            (3 * idx - 20, *(_maybe_null(rng, value) for value in row))
            for idx, row in enumerate(rows)
        ]

    def random_foreign_key():
        return rng.randrange(-1, 28)

    def random_strings(count):
        return rng.choices(["", "a", "A", "b\n"], k=count)

    return {
        "ref_country": [
            (country_id, "QQ", f"Q{country_id}", None, at(), at())
            for country_id in range(26)
        ],
        "client_address": make_staging_rows(
            lambda: [*random_strings(3), random_foreign_key()]
        ),
        "client_entity": make_staging_rows(
            lambda: [
                random_foreign_key(),
                *random_strings(3),
                random_foreign_key(),
                True,
                False,
            ]
        ),
        "client_engagement": make_staging_rows(
            lambda: [*random_strings(1), random_foreign_key(), *random_strings(2)]
        ),
    }


def _generate_json(rng, fields):
    """Serialize ``fields`` with some dropped or set to null; occasionally return malformed or non-object JSON."""
    text = json.dumps(
        {
            name: _maybe_null(rng, value)
            for name, value in fields.items()
            if rng.random() < 0.9
        }
    )
    return rng.choice(
        [text] * 12 + [text[:-1], f"{text} x", f"[{text}]", "", " \t", "null"]
    )


def _generate_posts(rng):
    texts = ["", "great", "GREAT", "awful", "not gréat 😀", "awful " * 600, 5]
    for line_id in rng.sample(range(-50, 500), 200):
        post = {
            "id": 2**62 + rng.randrange(60),
            "created_at": rng.choice(
                ["2025-01-31T23:30:00Z", "2025-01-31T23:30:00-02:00", "soon"]
            ),
            "full_text": rng.choice(texts),
            "entities": {
                "hashtags": [
                    {"text": tag}
                    for tag in rng.choices(["Tax", "tax", "É", "", None], k=2)
                ]
            },
        }
        source_metadata = (
            rng.choice("aabc"),
            rng.choice(["", "_a", "b/c d.gz"]),
            _random_boundary_timestamp(rng),
        )
        yield line_id, *source_metadata, _generate_json(rng, post), rng.choice(
            [None, 0, 1, 2]
        )


def _generate_responses(rng):
    label_ids = ["L1", "L2", "l2", "UNREAD"]
    label_names = ["Insurance", "Insurance", "insurance", "Urgent", None]

    def make_mime_part(depth):
        body = rng.choice(
            [
                {},
                {"data": rng.choice(["", "QQ", "QQ==", "-_8", "Q"])},
                {"attachmentId": "a"},
            ]
        )
        children = [
            make_mime_part(depth + 1) for _ in range(rng.randrange(3 - depth // 2))
        ]
        return {
            "mimeType": "A/b",
            "filename": rng.choice(["", "f"]),
            "body": body,
            "parts": children,
        }

    for response_id in rng.sample(range(1000), 200):
        if rng.random() < 0.2:
            labels = [
                {
                    "id": _maybe_null(rng, rng.choice(label_ids)),
                    "name": rng.choice(label_names),
                }
                for _ in range(3)
            ]
            endpoint, fields = "labels", {"labels": labels}
        else:
            endpoint = "message"
            fields = {"id": rng.choice("mnopq"), "threadId": rng.choice("tu")}
            fields["payload"] = make_mime_part(0)
            fields |= {
                "labelIds": rng.choices(label_ids, k=4),
                "internalDate": rng.choice(["-1", "1735689600123", "x"]),
            }
        fields |= {"error": {"code": 429}} if rng.random() < 0.1 else {}
        yield response_id, rng.choice("abcdef"), endpoint, _random_boundary_timestamp(
            rng
        ), _maybe_null(rng, _generate_json(rng, fields))


def _generate_fetches(rng):
    for fetch_id in rng.sample(range(1000), 150):
        sender = rng.choice(["From: ", "FROM:", "Cc: "]) + rng.choice(
            ["a@b.example", "X\n <Broker@Agency.example>"]
        )
        message_id, parent_id = (
            _maybe_null(rng, f"<{rng.randrange(50)}>") or "" for _ in range(2)
        )
        headers = [sender, f"Message-ID: {message_id}", f"in-reply-to: {parent_id}"]
        raw_message = "\n".join([*headers, "", "From: broker@agency.example"]).replace(
            "\n", rng.choice(["\n", "\r\n"])
        )
        metadata = (
            rng.choice(["INBOX", "inbox", "Sent"]),
            rng.choice([True, False, None]),
            _random_boundary_timestamp(rng),
        )
        yield fetch_id, rng.choice("ab"), rng.randrange(40), *metadata, _maybe_null(
            rng, raw_message.encode()
        )


def write_messy_tables(folder, model_tokens, seed=3):
    """Write all input tables to ``folder``. The rows are deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        **_generate_model_output(rng),
        **_generate_feeds(rng),
        image_files=_files(rng),
        post_lines=_generate_posts(rng),
        mail_api_responses=_generate_responses(rng),
        mail_fetches=_generate_fetches(rng),
        documents=[(1, None), (2, "great " * 900)],
        conversations=[(1, None, "great")] * 2,
        model_tokens=model_tokens,
    )
