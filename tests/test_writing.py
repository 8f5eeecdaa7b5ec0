"""Tests that text generation deduplicates calls, resumes after interruption and isolates failures. Prompts are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest

from graphdigest import Store
from graphdigest.plans import writing
from graphdigest.plans.writing import GenerationLimits, write_summary_texts
from tests.support import frame, collect_tuples

PROMPT_SCHEMA = "key int, prompt string"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns the output rows sorted by key and the writer calls logged during that run."""
    log_path = tmp_path / "calls"

    def run_job(prompts, generate=str.upper, limits=GenerationLimits()):
        def writer(prompt):
            with log_path.open("a") as log_file:
                log_file.write(f"{prompt[:20]}\n")
            return generate(prompt)

        log_path.write_text("")
        texts_df = write_summary_texts(
            frame(spark, enumerate(prompts), PROMPT_SCHEMA),
            writer,
            tmp_path / "out",
            limits,
        )
        return [row[2:] for row in sorted(collect_tuples(texts_df))], sorted(
            log_path.read_text().splitlines()
        )

    return run_job


def test_rerun_processes_only_failed_new_and_changed_prompts(spark, run, tmp_path):
    def generate_with_failures(prompt):
        return {"a": " A\n", "b": "", "none": None, "broken": "\ud800"}[prompt]

    rows, calls = run(
        ["a", "b", "bad", "a", "bad", "none", "broken"], generate_with_failures
    )
    assert calls == ["a", "b", "bad", "broken", "none"]
    failure = ("failed", None, "KeyError: 'bad'")
    assert rows[:5] == [
        ("written", " A\n", None),
        ("written", "", None),
        failure,
        ("written", " A\n", None),
        failure,
    ]
    assert [error.split(":")[0] for *_, error in rows[5:]] == [
        "TypeError",
        "UnicodeEncodeError",
    ]

    prompts = ["a", "b changed", "bad", "new", None]
    rows, calls = run(prompts)
    assert calls == ["", "b changed", "bad", "new"]
    assert rows == [
        ("written", text, None) for text in (" A\n", "B CHANGED", "BAD", "NEW", "")
    ]
    assert run(prompts) == (rows, [])

    store = Store.open(spark, tmp_path / "out")
    assert (
        store.read(writing.CALLS).where("error IS NOT NULL").count() == 3
        and store.read(writing.TEXTS).count() == 5
    )


@pytest.mark.parametrize(
    "limits",
    [GenerationLimits(2, batch_prompts=5), GenerationLimits(2, batch_bytes=5_010)],
)
def test_interruption_loses_only_uncommitted_batches(
    spark, run, tmp_path, monkeypatch, limits
):
    prompts = [f"{n:02}" + "." * 1_000 for n in range(40)]
    original_commit = Store.commit

    def interrupt_third_commit(store, **writes):
        if store.number == 2:
            raise InterruptedError
        return original_commit(store, **writes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", interrupt_third_commit)
        run(prompts, limits=limits)
    committed = {
        call.summary_text[:20]
        for call in Store.open(spark, tmp_path / "out").read(writing.CALLS).collect()
    }

    rows, calls = run(prompts, limits=limits)
    assert 10 < len(committed) < 30 and calls == sorted(
        {prompt[:20] for prompt in prompts} - committed
    )
    assert rows == [("written", prompt, None) for prompt in prompts]


def test_each_summary_is_generated_from_its_own_prompt(on_odd):
    def get_expected_result(prompt):
        digest = sha256(prompt.encode()).hexdigest()
        return ("failed", None, True) if digest < "2" else ("written", digest, False)

    on_odd.start("write_summary_texts", "summary_context", "personalized_context")
    prompts = [("general", None, *row) for row in on_odd["summary_context"]]
    prompts += [
        (str(request_id), *rest) for request_id, *rest in on_odd["personalized_context"]
    ]
    actual = Counter(
        (*row[:-1], bool(row[-1])) for row in on_odd["write_summary_texts"]
    )
    assert len(prompts) > 10 and actual == Counter(
        (*row, *get_expected_result(row[-1])) for row in prompts
    )
