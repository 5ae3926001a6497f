"""Test pattern-based and assignment-based secret detection. All credentials here are fake test data."""

import hashlib
import random
import re
import time

import pytest

from grantgraph.llm.assignments import parse_assignments
from grantgraph.llm.jobs import secret_spans
from grantgraph.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)

SECRET = "Zq7!made~up#9"
SECRET_TEMPLATES = [
    'db_pwd = "{}"',
    "self.clientSecret: Optional[str] = r'{}'",
    "const apiKey = `{}`;",
    'static const char PASSPHRASE[] = "{}";',
    'var authToken string = "{}"',
    'signing_key := "{}"',
    "$config['db_pass'] = '{}';",
    "['private_key' => '{}']",
    "define('AUTH_KEY', '{}');",
    'os.environ.get("SERVICE_TOKEN", "{}")',
    'source.setPassword("{}");',
    '#define WIFI_PASS "{}"',
    '{{"user": "ann", "credentials": "{}"}}',
    "database:\n  pwd: {}  # rotate",
    "export PGPASSWORD={} && psql",
    "ENV ADMIN_PW {}",
    "mysql --password {} shop",
    "- name: DB_PASSWORD\n  value: {}",
    '<add key="ApiKey" value="{}" />',
    "<passphrase>{}</passphrase>",
    'dsn = "Server=db;Pwd={};Port=1"',
    "postgres://ann:{}@db.example/shop",
    "// don't keep: pwd = '{}'",
    'master_key = """{}"""',
    'user, pwd = "admin", "{}"',
    'pwd, port, user = "{}", read(1, 2), "admin"',
    'pwd = os.getenv("DB") or "{}"',
    'pwd = cast(os.environ.get("DB_PWD", "{}"))',
    'const pwd = process.env.DB1 || "{}";',
    'pwd = settings["db1"] ?? "{}"',
    'pwd = "{}" if stage == "prod1" else ask()',
    'pwd = stage == "prod1" ? "{}" : other1;',
    'pwd = unknown1 + "{}"',
    'pwd = base64.b64decode("{}")',
    'String pwd = new String("{}");',
    'pwd = \\\n    "{}"',
    'String pwd =\n    "{}";',
    'api_keys = [\n    "{}",\n]',
    "passwords:\n  - {}\nhost: db1.example",
    "tls:\n  private_key: |\n    {}\n  host: db1.example",
    "pwd: &shared {}",
    "run ${{DB_PASS:-{}}}",
]
NON_SECRET_SNIPPETS = [
    'password_file = "/run/keys/db1.txt"',
    'token_url = "https://login.example/v2"',
    "max_tokens = 4096",
    'sort_key = "created_at"',
    'eos_token = "</s>"',
    'pwd = getpass("Enter 1 password!")',
    'pwd = os.environ["DB_PWD_2"]',
    "connect(pwd=options.pwd)",
    'db_pwd = "${DB_PWD_2}"',
    "db_pwd: {{ vault_pwd_2 }}",
    'db_pwd = "changeme123"',
    '"passphrase": "Must be at least 8 characters"',
    '"passphrase": "密码不能为空"',
    'if pwd == "Zq7!made~up#9": pass',
    "The key: nobody knows. It's the secret: they don't.",
    'part = "Zq7!made~up#9"\npart = load()\npwd = part',
    'pwd, user = ask(), "admin1"',
    'pwd = str(request.form["pass1"])',
    "pwd = line1.strip()",
    'pwd = config.get("database", "db_pwd1")',
    '"credentials":\n    "user1": "ann"',
    "secrets:\n  - db_password\n  - name: db1",
]
ADVERSARIAL_FRAGMENTS = [
    "a=",
    '\\"',
    "'",
    "(",
    "<a ",
    "{",
    "${",
    "x = x + x\n",
    '"a" ',
    "://a:",
    " ",
    "K",
    "token",
]
ADVERSARIAL_FRAGMENTS += [
    "a = ",
    "a, ",
    "a = f(",
    "a = [",
    "a = b if ",
    "a = b or ",
    "a: |\n ",
    "f(a)",
    "a = b ? ",
]


def literals(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in find_secrets(text)
        if kind not in PATTERNS
    ]


def reference_base_spans(text: str | None) -> list[str]:
    """Find spans by trying each pattern at every position, resuming after a match even if it is too short to report."""
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    spans = []
    for rank, (kind, pattern, min_length) in enumerate(rules):
        pos, match_at = 0, re.compile(pattern).match
        while pos < len(text or ""):
            match = match_at(text, pos)
            if match and len(match[1]) >= min_length:
                spans.append((pos, rank, f"{kind}:{pos}:{match.end()}"))
            pos = match.end() if match else pos + 1
    return [span for *_, span in sorted(spans)]


def assert_base_spans(actual, rows: list[tuple]) -> None:
    expected = {doc_id: reference_base_spans(text) for doc_id, text in rows}
    actual = collect_sorted_rows(actual)
    assert len(actual) == len(rows) and any(expected.values())
    for doc_id, *counts, digest, spans in actual:
        assert counts == [
            sum(span.startswith(kind) for span in expected[doc_id]) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected[doc_id]).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(PATTERNS))
        ] == expected[doc_id]


@pytest.mark.parametrize("syntax", SECRET_TEMPLATES)
def test_detects_secret_literal_in_each_syntax(syntax):
    assert literals(f"🧬 first line\n{syntax.format(SECRET)}\nlast line") == [
        ("literal", SECRET)
    ]


@pytest.mark.parametrize("text", NON_SECRET_SNIPPETS)
def test_ignores_settings_references_placeholders_and_prose(text):
    assert literals(text) == []


@pytest.mark.parametrize(
    "text",
    [
        'a = "Zq7!"\nb = "up#9"\nunused = "k3!x"\nc = a\npwd = c + b',
        "A=Zq7!\nB=up#9\nDB_PASS=${A}${B}",
        'a = "old1!"\na = "Zq7!"\na += "up#9"\nlogin(user, passphrase=a)',
        '$a = "Zq7!"; $b = "up#9"; $pwd = "$a$b";',
        '$a = "Zq7!"; $b = "up#9"; $pwd = $a . $b;',
        'a, b = "Zq7!", "up#9"\npwd = "".join([a, b])',
        'pwd = a = "Zq7!" + "up#9"',
        'pwd = os.environ.get("A", "Zq7!") + System.getProperty("b", "up#9")',
        'a = "Zq7!" if live else "up#9"\npwd = a.encode()',
        'parts = {"a": "Zq7!", "b": "up#9"}\npwd = parts["a"] + parts["b"]',
        "DB_PASS=${A:-Zq7!}${B:-up#9}",
        "one: &a Zq7!\ntwo: *a\nb: up#9\npwd: ${two}${b}",
        'HEAD, x = 1\nHEAD = "Zq7!"\nTAIL = "up#9"\nheaders = {"Authorization": f"{Keys.HEAD}{TAIL}"}',
    ],
)
def test_detects_constants_propagated_to_sensitive_variables(text):
    assert literals(text) == [("constant", "Zq7!"), ("constant", "up#9")]


def test_classifies_concatenated_literals_by_combined_value():
    assert literals('pwd = ("Z7"\n       "q!"\n       + "9x")') == [
        ("literal", part) for part in ("Z7", "q!", "9x")
    ]
    assert literals('pwd = "Z7"') == []


def test_detects_each_line_of_deeply_indented_block_scalar():
    lines = ["bWFkZSB1cCBmb3IgYSB0ZXN0", "bm90IGEga2V5IGF0IGFsbA=="]
    text = (
        "        signing_key: |-\r\n"
        + "".join(f"            {line}\r\n" for line in lines)
        + "        port: 8443"
    )
    assert literals(text) == [("literal", line) for line in lines]


def test_constant_propagation_matches_direct_evaluation():
    rng = random.Random(1)
    for _ in range(200):
        values, lines, expected = {}, [], []
        for line_no in range(12):
            parts = [
                rng.choice([*values, f'"x{line_no} {rng.choice("?!")}"'])
                for _ in range(rng.randint(1, 3))
            ]
            name = rng.choice("abcd")
            value = "".join(values.get(part, part.strip('"')) for part in parts)
            operator = rng.choice(["=", "+="]) if name in values else "="
            values[name] = values[name] + value if operator == "+=" else value
            lines.append(f"{name} {operator} {' + '.join(parts)}")
            expected.append(
                (name, len(values[name]), values[name].count(" "), set(values[name]))
            )
        assignments = parse_assignments("\n".join(lines))
        assert [
            (a.name, a.value.length, a.value.n_spaces, a.value.alphabet)
            for a in assignments
        ] == expected


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(piece):
    start = time.process_time()
    findings = literals(f'x = "{SECRET}"\n' + piece * 30_000 + "\npwd = x")
    assert findings == [("constant", SECRET)] and time.process_time() - start < 5


def test_base_spans_match_reference_on_random_texts(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *" \"':=é🧬\n",
        "token",
        "TOKEN",
        "toKen",
        "ſecret",
        "api_key",
        "ApiKey",
    ]
    fragments += ["abc", "AKIA", "MADEUP00", "0f" * 6]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (doc_id, "".join(rng.choices(fragments, k=60)))
            for doc_id in range(100, 700)
        ),
    ]
    rows.append((99, "secret: token : abcdefgh"))
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_spans(secret_spans(spark, str(tmp_path)), rows)


def test_base_spans_match_reference_on_sample_corpus(spark, small_dir):
    rows = (
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_base_spans(secret_spans(spark, small_dir), rows)


def test_prefilter_preserves_all_findings_and_edge_case_rows(spark):
    long_text = generate_prose(random.Random(3), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *NON_SECRET_SNIPPETS,
        *(syntax.format(SECRET) for syntax in SECRET_TEMPLATES),
        f"{long_text}\nsalt = '{SECRET}'",
    ]
    rows = [
        *enumerate(texts),
        (None, "Bearer made.up0123"),
        (None, "Bearer made.up0123"),
    ]
    docs = with_colliding_columns(make_documents(spark, rows)).selectExpr(
        "*", "1 AS secrets"
    )
    scanned = scan_secrets(docs)
    assert scanned.columns == docs.columns and "Exchange" not in explain_plan(scanned)
    expected = [
        (doc_id, [finding._asdict() for finding in find_secrets(text or "")])
        for doc_id, text in rows
    ]
    assert_rows(scanned.select("doc_id", "secrets"), expected)
    assert all(findings for _, findings in expected[-3:])
    assert scan_secrets(make_documents(spark, [])).count() == 0


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    expected_by_text = {
        f'🧬 token = "{"0f" * 20}"; user = "ann"': '🧬 token = "#"; user = "ann"',
        "a=Zq7!x\npwd=$a": "a=#\npwd=$a",
    }
    expected_by_text |= {
        text: text for text in [*EDGE_CASE_TEXTS, "The key: nobody knows."]
    }
    assert_rows(
        redact_secrets(make_documents(spark, enumerate(expected_by_text)), mask="#"),
        enumerate(expected_by_text.values()),
    )
