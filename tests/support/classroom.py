"""Two small synthetic datasets: a clean one with three learners, and the same data plus edge-case records."""

from datetime import timedelta

from learnlake.tables import bronze
from tests.support.records import (
    make_post_practice_feedback,
    copy_with_overrides,
    make_answer,
    time_at,
    make_pre_practice_feedback,
    check_in,
    make_passage,
    make_practice_event,
    make_profile,
    make_question,
    make_tutoring_event,
)

SYSTEMS = "Operating Systems"
PROGRAMMING = "Programming"

CLEAN_DATASET = {
    bronze.LEARNER_PROFILES: [
        make_profile("ada"),
        make_profile("ada", time_at(days=-10), "intermediate"),
        make_profile("ben"),
        make_profile("cai"),
    ],
    bronze.QUESTION_BANK: [
        make_question("paging", SYSTEMS, "Virtual Memory", "B"),
        make_question("swapping", SYSTEMS, "Virtual Memory", "C"),
        make_question("stopping", PROGRAMMING, "Recursion", "A"),
        make_question("depth", PROGRAMMING, "Recursion", "D"),
        make_question("segments", SYSTEMS, "Process Memory Layout", "A"),
    ],
    bronze.REFERENCE_MATERIALS: [
        make_passage(
            "r1",
            SYSTEMS,
            "What a page fault is",
            "A page fault interrupts the program.",
        ),
        make_passage(
            "r2",
            SYSTEMS,
            "Serving a page fault",
            "After a page fault the kernel fetches the page.",
        ),
        make_passage(
            "r3",
            SYSTEMS,
            "Why virtual memory helps",
            "Virtual memory isolates programs.",
        ),
        make_passage(
            "r4",
            PROGRAMMING,
            "Recursion needs a base case",
            "The base case ends the calls.",
            "approved",
        ),
        make_passage(
            "r5",
            PROGRAMMING,
            "Recursion or loops",
            "Recursion uses the stack.",
            "approved",
        ),
        make_passage(
            "r6",
            SYSTEMS,
            "A tour of process memory layout",
            "Process memory has a stack and a heap.",
        ),
    ],
    bronze.LEARNING_EVENTS: [
        make_tutoring_event(
            "t1", "ada", "s1", time_at(), [SYSTEMS, "Virtual Memory", "Page Fault"]
        ),
        make_practice_event(
            "p1",
            "ada",
            "s1",
            time_at(minutes=20),
            [make_answer("paging", "A", hints=2), make_answer("swapping", "C")],
        ),
        make_tutoring_event(
            "t2", "ben", "s2", time_at(days=1), [PROGRAMMING, "Recursion", "Base Case"]
        ),
        make_practice_event(
            "p2",
            "ben",
            "s2",
            time_at(days=1, minutes=20),
            [make_answer("stopping", "A"), make_answer("depth", "B")],
        ),
        make_tutoring_event(
            "t3",
            "cai",
            "s3",
            time_at(days=2),
            [SYSTEMS, "Process Memory", "Memory Layout"],
        ),
        make_practice_event(
            "p3",
            "cai",
            "s3",
            time_at(days=2, minutes=20),
            [make_answer("segments", "A")],
        ),
    ],
    bronze.LEARNING_FEEDBACK: [
        make_pre_practice_feedback("b1", "ada", "s1", time_at(minutes=10), (4, 3, 8)),
        make_post_practice_feedback(
            "a1", "ada", "s1", time_at(minutes=30), (5, 5, 7, True)
        ),
        check_in(
            "c1",
            "ada",
            "s1",
            time_at(days=3),
            [("topic_virtual_memory", 4, 4, True), ("topic_recursion", 7, 7, False)],
        ),
        make_pre_practice_feedback(
            "b2", "ben", "s2", time_at(days=1, minutes=10), (9, 9, 3)
        ),
        make_post_practice_feedback(
            "a2", "ben", "s2", time_at(days=1, minutes=30), (5, 5, 7, True)
        ),
        check_in("c2", "ben", "s2", time_at(days=4), [("topic_recursion", 5, 5, True)]),
        make_pre_practice_feedback(
            "b3", "cai", "s3", time_at(days=2, minutes=10), (7, 7, 4)
        ),
        make_post_practice_feedback(
            "a3", "cai", "s3", time_at(days=2, minutes=30), (9, 9, 2, False)
        ),
        check_in(
            "c3",
            "cai",
            "s3",
            time_at(days=5),
            [
                ("topic_memory_layout", 9, 9, False),
                ("topic_virtual_memory", 6, 6, False),
            ],
        ),
    ],
}

_LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)
_WEEK_LATER = time_at(days=7, minutes=20)

# These records include intentionally malformed payloads.
_EDGE_CASE_RECORDS = {
    bronze.LEARNER_PROFILES: [
        make_profile("ben", time_at(days=1), "  éLITE self-taught\t"),
        copy_with_overrides(
            make_profile("cai", time_at(days=-5)), {"registration_date": "2025-02-30"}
        ),
        copy_with_overrides(make_profile("dee"), {"registration_date": "2031-01-01"}),
        make_profile("eve", time_at(days=-30, microseconds=1500)),
        make_profile("eve", time_at(days=-30, microseconds=1500)),
        make_profile(""),
        copy_with_overrides(make_profile("fay"), profile_updated_at=None),
        copy_with_overrides(make_profile("gus"), raw_payload="[]"),
    ],
    bronze.QUESTION_BANK: [
        make_question("paging", SYSTEMS, "Virtual Memory", "D", version=2),
        make_question("spaced", " operating \t SYSTEMS", "virtual  memory"),
        make_question("twin", PROGRAMMING, "Virtual Memory"),
        make_question("namesake", SYSTEMS, PROGRAMMING),
        make_question("homeless", SYSTEMS, None),
        copy_with_overrides(
            make_question("retired", "Networks", "Routing"), {"is_active": False}
        ),
        copy_with_overrides(
            make_question("unsure", "Networks", "Switching"), {"is_active": None}
        ),
        copy_with_overrides(
            make_question("copy", PROGRAMMING, "Recursion"),
            {"content_hash": "hash of depth v1"},
        ),
        copy_with_overrides(
            make_question("wordy", SYSTEMS, "Files"), {"difficulty_level": "hard"}
        ),
        make_question("lower", SYSTEMS, "Files", "a"),
    ],
    bronze.REFERENCE_MATERIALS: [
        make_passage(
            "r7",
            "Pottery",
            "Glazes at 100% (C++)",
            "x" * 30_000 + " Crème brûlée, at the very end.",
            "rumour",
        ),
        copy_with_overrides(
            make_passage("r8", SYSTEMS, "Unfiled remarks", "About thrashing."),
            {"domain": None},
        ),
        make_passage(
            "r9",
            PROGRAMMING,
            "Recursion or loops",
            "Recursion uses the stack.",
            " EXTERNAL ",
        ),
        make_passage("r10", SYSTEMS, "  ", "No title."),
    ],
    bronze.LEARNING_EVENTS: [
        make_tutoring_event(
            "t4",
            "ada",
            "s1",
            time_at(hours=15, seconds=30),
            [None, "", " Recursion", "Recursion", "Recursion", "ck"],
        ),
        make_tutoring_event(
            "t5",
            "ada",
            "s4",
            time_at(days=7),
            ["CRÈME BRÛLÉE", "100% (c++", "thrashing", "unheard\tof", "Routing"],
        ),
        make_tutoring_event("t6", "nobody", " ", time_at(), ["Virtual  memory"]),
        make_tutoring_event("t7", "ben", "s5", time_at(days=2), []),
        make_practice_event(
            "p4",
            "ada",
            "s4",
            _WEEK_LATER,
            [make_answer("paging", "D", 2), make_answer("paging", "D"), None],
        ),
        make_practice_event(
            "p5",
            "ada",
            "s6",
            _WEEK_LATER + timedelta(microseconds=1),
            [make_answer("spaced", "B", hints=3)],
        ),
        make_practice_event(
            "p6",
            "ben",
            "s2",
            time_at(days=1, minutes=25),
            [make_answer("twin", "a"), make_answer("homeless", "A")],
        ),
        make_practice_event(
            "p7",
            "ben",
            "s7",
            time_at(days=9),
            [make_answer("paging", "B", 9), make_answer("retired", "A", seconds=-1)],
        ),
        make_practice_event(
            "p8",
            "cai",
            "s8",
            time_at(days=9),
            [make_answer("segments", letter) for letter in "AABBB"],
        ),
        copy_with_overrides(
            make_practice_event(
                "p9", "ada", "s0", time_at(days=-1), [make_answer("paging", "C")]
            ),
            ingestion_time=time_at(days=6),
        ),
        copy_with_overrides(
            make_practice_event("p10", "ada", "s1", time_at(), []),
            {"answers": [{"hints_used": "two"}]},
        ),
        copy_with_overrides(
            make_practice_event("p11", "ada", "s1", time_at(), []),
            raw_payload='{"answers": [{"question_id": "pag',
        ),
        copy_with_overrides(
            make_practice_event("p12", "ada", "s1", time_at(), []),
            source_system="kafka",
        ),
        make_practice_event(
            "twice", "ada", "s1", time_at(), [make_answer("paging", "B")]
        ),
        make_practice_event(
            "twice", "ada", "s1", time_at(), [make_answer("paging", "C")]
        ),
        copy_with_overrides(
            make_tutoring_event("t8", "ada", "s1", time_at(), ["Recursion"]),
            event_id=None,
            raw_payload=None,
        ),
    ],
    bronze.LEARNING_FEEDBACK: [
        make_pre_practice_feedback("b4", "ada", "s1", time_at(minutes=11), (8, 3, 8)),
        make_post_practice_feedback(
            "a4", "ada", "s4", time_at(days=7), (2, 11, 7, True)
        ),
        make_post_practice_feedback(
            "a5", "ada", "s4", time_at(days=7, minutes=5), (3, 4, 7, False)
        ),
        copy_with_overrides(
            make_pre_practice_feedback("b5", "cai", "s8", time_at(days=8), (7, 5, 5)),
            ingestion_time=time_at(days=8) + _LATE_ARRIVAL_THRESHOLD,
        ),
        make_post_practice_feedback(
            "a6", "cai", "s8", time_at(days=9, minutes=1), (6, 5, 5, False)
        ),
        copy_with_overrides(
            make_pre_practice_feedback("b6", "cai", "s8", time_at(days=8), (10, 5, 5)),
            ingestion_time=time_at(days=8, seconds=1) + _LATE_ARRIVAL_THRESHOLD,
        ),
        copy_with_overrides(
            make_pre_practice_feedback("b7", "ben", "s2", time_at(days=1), (5, 5, 5)),
            ingestion_time=time_at(days=1, microseconds=-1),
        ),
        copy_with_overrides(
            make_post_practice_feedback(
                "a7", "ben", "s2", time_at(days=1), (5, 5, 5, True)
            ),
            {"still_confused": None},
        ),
        copy_with_overrides(
            make_post_practice_feedback(
                "a8", "ben", "s2", time_at(days=1), (5, 5, 5, True)
            ),
            feedback_stage="After_Practice",
        ),
        copy_with_overrides(
            make_post_practice_feedback(
                "a9", "ben", "s2", time_at(days=1), (5, 5, 5, True)
            ),
            feedback_time=None,
        ),
        check_in(
            "c4",
            "ben",
            "s5",
            time_at(days=6),
            [
                ("topic_recursion", 2, 2, True),
                ("topic_recursion", 9, 9, False),
                ("topic_Recursion", 3, 3, True),
                ("topic_topic_unknown", 5, 5, None),
                (None, 1, 1, True),
            ],
        ),
    ],
}

EDGE_CASE_DATASET = {
    table: records + _EDGE_CASE_RECORDS[table]
    for table, records in CLEAN_DATASET.items()
}
