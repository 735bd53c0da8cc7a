"""Tasks that ask the ``git`` program for the refs and objects of bare mirrors, in bounded batches.

When Git stumbles over a damaged object, a task says so in a row with ``is_damaged`` and goes on to the next mirror.
"""

import hashlib
import itertools
import os
import re
import subprocess
import zlib
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import IO

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# A mirror's ids are dealt into shards of this many, which different tasks then read.
IDS_PER_SHARD = 10_000

# A task looks through this many bytes of a pack's index, which is about two million objects.
INDEX_BYTES_PER_PIECE = 64 << 20

# About what one ref takes in a packed-refs file.
PACKED_REF_BYTES = 64

PIECE_COLUMNS = ["piece", "share"]
LISTED_COLUMNS = ["ref_name", "object_id", "share"]
PEELED_COLUMNS = ["commit_hash", "ref_name", "object_id"]

_BATCH_CHECK_ID_AND_TYPE = "--batch-check=%(objectname) %(objecttype)"


def validate_mirror_dirs(
    manifest: Batches, root: str, ask_git: bool = False
) -> Batches:
    """Resolve each ``git_dir`` against ``root`` and name its problem, if it has one.

    ``boundary`` is a digest of where a shallow mirror's history is cut off, and empty for a whole one. ``ref_shares``
    says among how many tasks its refs should be divided. What looks like a mirror is probed only with ``ask_git``.
    """
    for batch in manifest:
        folders = [
            os.path.join(root, git_dir) for git_dir in batch["git_dir"].to_pylist()
        ]
        problems = [_diagnose_mirror(folder, ask_git) for folder in folders]
        found = {
            "git_dir": folders,
            "problem": problems,
            "boundary": map(_shallow_boundary_digest, folders),
        }
        texts = {"repo_name": batch["repo_name"]} | {
            name: _to_string_array(found[name]) for name in found
        }
        yield pa.record_batch(
            texts
            | {"ref_shares": pa.array(map(_count_ref_splits, folders), pa.int64())}
        )


def list_refs(mirrors: Batches) -> Batches:
    """Each ref with the id that it points at, which opens no object.

    Its ``share`` follows from its name alone, so a task that is tried again sends each ref where it went before.
    """

    def shards(git_dir: str, shares: int) -> Iterator[list]:
        for lines in _split_into_shards(
            _stream_git_lines(
                git_dir, "for-each-ref", "--format=%(objectname) %(refname)"
            )
        ):
            object_ids, names = zip(*(line.split(" ", 1) for line in lines))
            yield [
                names,
                object_ids,
                [str(zlib.crc32(name.encode()) % shares) for name in names],
            ]

    return _build_mirror_batches(
        _iter_mirrors(mirrors, "ref_shares"), shards, LISTED_COLUMNS
    )


def peel_refs(refs: Batches) -> Batches:
    """The listed refs with the commit behind any tags. A listing that broke off stays damaged."""

    def peeled(
        git_dir: str, names: list[str | None], object_ids: list[str]
    ) -> Iterator[list]:
        if None in names:
            raise subprocess.SubprocessError(git_dir)
        yield [
            _resolve_commit_ids(
                git_dir, [f"{object_id}^{{}}" for object_id in object_ids]
            ),
            names,
            object_ids,
        ]

    for batch in refs:
        by_mirror = pa.table(batch).group_by(
            ["repo_name", "git_dir"], use_threads=False
        )
        mirrors = by_mirror.aggregate([("ref_name", "list"), ("object_id", "list")])
        yield from _build_mirror_batches(
            zip(*mirrors.to_pydict().values()), peeled, PEELED_COLUMNS
        )


def list_pieces(mirrors: Batches) -> Batches:
    """Divide each mirror's objects, and those that it borrows, into pieces that tasks can list on their own.

    A ``piece`` is a pack's index with a ``share`` such as ``2/5``, or a folder of loose objects with the names of the
    packs that have pieces of their own.
    """

    def pieces(git_dir: str) -> Iterator[list]:
        found = []
        for folder in _iter_object_dirs(Path(git_dir, "objects"), set()):
            indexes = _list_pack_indexes(folder)
            found.append((str(folder), " ".join(index.name for index in indexes)))
            for index in indexes:
                parts = 1 + index.stat().st_size // INDEX_BYTES_PER_PIECE
                found += [(str(index), f"{part}/{parts}") for part in range(parts)]
        yield list(zip(*found))

    return _build_mirror_batches(_iter_mirrors(mirrors), pieces, PIECE_COLUMNS)


def list_commits(pieces: Batches) -> Batches:
    """The ids of the commits in each piece. Trees and blobs, which far outnumber them, never leave this task."""

    def commit_ids(git_dir: str, piece: str, share: str) -> Iterator[str]:
        for object_ids in _split_into_shards(
            _iter_object_ids(git_dir, Path(piece), share)
        ):
            answers = (
                _run_cat_file(git_dir, _BATCH_CHECK_ID_AND_TYPE, object_ids)
                .decode()
                .splitlines()
            )
            if any(answer.endswith(" missing") for answer in answers):
                raise subprocess.SubprocessError(piece)
            yield from (
                answer.removesuffix(" commit")
                for answer in answers
                if answer.endswith(" commit")
            )

    return _build_mirror_batches(
        _iter_mirrors(pieces, *PIECE_COLUMNS),
        lambda *piece: zip(_split_into_shards(commit_ids(*piece))),
        ["commit_hash"],
    )


def list_new_commits(revisions: Batches) -> Batches:
    """The ids of the commits that a mirror's plain ``revision`` rows reach and those with a leading ``^`` do not.

    A mirror's rows must lie together. An id that it no longer has is passed over, which can only lengthen the list.
    """

    def commit_ids(git_dir: str, rows: Iterable[tuple]) -> Iterator[list]:
        request = (f"{revision}\n" for _, _, revision in rows)
        return zip(
            _split_into_shards(
                _stream_git_lines(
                    git_dir, "rev-list", "--ignore-missing", "--stdin", request=request
                )
            )
        )

    mirrors = itertools.groupby(
        _iter_mirrors(revisions, "revision"), lambda row: row[:2]
    )
    return _build_mirror_batches(
        ((*mirror, rows) for mirror, rows in mirrors), commit_ids, ["commit_hash"]
    )


def read_headers(wanted: Batches) -> Batches:
    """The text of each ``commit_hash`` up to its message, as ``body``."""

    def headers(git_dir: str, commits: list[str]) -> Iterator[list]:
        yield [
            commits,
            list(
                _parse_object_headers(
                    _run_cat_file(git_dir, "--batch=%(objectsize)", commits)
                )
            ),
        ]

    for batch in wanted:
        mirrors = (
            pa.table(batch)
            .group_by(["repo_name", "git_dir"])
            .aggregate([("commit_hash", "distinct")])
        )
        yield from _build_mirror_batches(
            zip(*mirrors.to_pydict().values()), headers, ["object_id", "body"]
        )


def _build_mirror_batches(
    mirrors: Iterable[tuple], shards: Callable[..., Iterable], columns: list[str]
) -> Batches:
    """A batch for each of a mirror's ``shards``, which give the values of the ``columns``."""

    def batch(shard: int, is_damaged: bool, values: Iterable) -> pa.RecordBatch:
        arrays = dict(zip(columns, map(_to_string_array, values)))
        origin = {
            "repo_name": repo_name,
            "git_dir": git_dir,
            "shard": shard,
            "is_damaged": is_damaged,
        }
        size = len(arrays[columns[0]])
        return pa.record_batch(
            {name: pa.repeat(value, size) for name, value in origin.items()} | arrays
        )

    for repo_name, git_dir, *arguments in mirrors:
        try:
            for values in shards(git_dir, *arguments):
                yield batch(
                    zlib.crc32(repr([column[0] for column in values]).encode()),
                    False,
                    values,
                )
        except (
            subprocess.SubprocessError,
            FileNotFoundError,
            BrokenPipeError,
        ) as error:
            # A process that was killed says nothing about the mirror, so the task fails and is tried again.
            if getattr(error, "returncode", 0) < 0:
                raise
            yield batch(0, True, [[None]] * len(columns))


def _diagnose_mirror(folder: str, ask_git: bool) -> str | None:
    if not os.path.isdir(folder):
        return "missing_directory"
    if not ask_git and all(
        os.path.exists(os.path.join(folder, name))
        for name in ("HEAD", "objects", "refs")
    ):
        return None
    probe = _build_git_command(
        folder, "for-each-ref", "--count=1", "--format=%(refname)"
    )
    return (
        "unreadable"
        if subprocess.run(
            probe, stdin=subprocess.DEVNULL, capture_output=True
        ).returncode
        else None
    )


def _shallow_boundary_digest(git_dir: str) -> str:
    cut = os.path.join(git_dir, "shallow")
    return (
        hashlib.sha256(Path(cut).read_bytes()).hexdigest()
        if os.path.isfile(cut)
        else ""
    )


def _count_ref_splits(git_dir: str) -> int:
    packed = os.path.join(git_dir, "packed-refs")
    count = os.path.getsize(packed) // PACKED_REF_BYTES if os.path.isfile(packed) else 0
    count += sum(len(loose) for _, _, loose in os.walk(os.path.join(git_dir, "refs")))
    return 1 + count // IDS_PER_SHARD


def _iter_object_dirs(folder: Path, seen: set[Path]) -> Iterator[Path]:
    """A folder of objects, and those that it names as alternates."""
    if (folder := folder.resolve()) in seen:
        return
    seen.add(folder)
    yield folder
    alternates = folder / "info" / "alternates"
    for line in alternates.read_text().splitlines() if alternates.is_file() else []:
        if line and not line.startswith("#"):
            yield from _iter_object_dirs(folder / line, seen)


def _list_pack_indexes(folder: Path) -> list[Path]:
    """Git ignores an index whose pack is gone."""
    return sorted(
        index
        for index in folder.glob("pack/*.idx")
        if index.with_suffix(".pack").exists()
    )


def _iter_object_ids(git_dir: str, piece: Path, share: str) -> Iterator[str]:
    """Loose objects may have been packed since the pieces were made, so their piece also covers any new pack."""
    if piece.suffix == ".idx":
        part, parts = map(int, share.split("/"))
        (hash_name,) = _stream_git_lines(git_dir, "rev-parse", "--show-object-format")
        with piece.open("rb") as index:
            entries = _stream_git_lines(
                git_dir, "show-index", f"--object-format={hash_name}", source=index
            )
            yield from (
                entry.split()[1]
                for entry in itertools.islice(entries, part, None, parts)
            )
        return
    names = (path.parent.name + path.name for path in piece.glob("??/*"))
    yield from (name for name in names if re.fullmatch("[0-9a-f]+", name))
    for index in _list_pack_indexes(piece):
        if index.name not in share.split():
            yield from _iter_object_ids(git_dir, index, "0/1")


def _build_git_command(git_dir: str, *arguments: str) -> list[str]:
    return ["git", "--no-replace-objects", f"--git-dir={git_dir}", *arguments]


def _stream_git_lines(
    git_dir: str, *arguments: str, request: Iterable[str] = (), source: IO | None = None
) -> Iterator[str]:
    """What Git answers to the file ``source``, or to a ``request`` that it reads whole before it answers."""
    command = _build_git_command(git_dir, *arguments)
    with subprocess.Popen(
        command, stdin=source or subprocess.PIPE, stdout=subprocess.PIPE
    ) as process:
        if process.stdin:
            process.stdin.writelines(map(str.encode, request))
            process.stdin.close()
        for line in process.stdout:
            yield line.rstrip(b"\n").decode(errors="replace")
    if process.returncode:
        raise subprocess.CalledProcessError(process.returncode, process.args)


def _run_cat_file(git_dir: str, mode: str, names: list[str]) -> bytes:
    """For an object that it cannot unpack, Git may only print an error and call it missing."""
    request = "".join(f"{name}\n" for name in names).encode()
    command = _build_git_command(git_dir, "cat-file", "--buffer", mode)
    untranslated = os.environ | {"LC_ALL": "C"}
    answer = subprocess.run(
        command, input=request, capture_output=True, check=True, env=untranslated
    )
    if b"error: " in answer.stderr:
        raise subprocess.SubprocessError(answer.stderr)
    return answer.stdout


def _resolve_commit_ids(git_dir: str, names: list[str]) -> list[str | None]:
    """For each name, the id that it resolves to if that is a commit."""
    answers = (
        _run_cat_file(git_dir, _BATCH_CHECK_ID_AND_TYPE, names).decode().splitlines()
    )
    return [
        answer.removesuffix(" commit") if answer.endswith(" commit") else None
        for answer in answers
    ]


def _parse_object_headers(output: bytes) -> Iterator[str]:
    """Split Git's answer: for each object a line with its size, that many bytes and a line break."""
    position = 0
    while position < len(output):
        start = output.index(b"\n", position) + 1
        if not output[position : start - 1].isdigit():
            raise subprocess.SubprocessError(output[position:start])
        end = start + int(output[position:start])
        yield b"".join(output[start:end].partition(b"\n\n")[:2]).decode(
            errors="replace"
        )
        position = end + 1


def _iter_mirrors(mirrors: Batches, *more: str) -> Iterator[tuple[str, ...]]:
    for batch in mirrors:
        yield from zip(
            *batch.select(["repo_name", "git_dir", *more]).to_pydict().values()
        )


def _split_into_shards(lines: Iterator[str]) -> Iterator[list[str]]:
    return iter(lambda: list(itertools.islice(lines, IDS_PER_SHARD)), [])


def _to_string_array(values: Iterable[str | None]) -> pa.Array:
    return pa.array(list(values), pa.string())
