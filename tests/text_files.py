"""Test helpers for reading and writing plain text files without Spark."""

from pathlib import Path


def write_text_file(path: Path, lines) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]
