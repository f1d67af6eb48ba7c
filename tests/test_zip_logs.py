"""The archive data source as a table and as a stream, with made-up logs."""

from __future__ import annotations

import os
import zipfile

from hostlens.sources.zip_logs import register_zip_logs
from hostlens.streaming.archives import follow_archives, read_archive_alerts, read_unreadable_archives

SYSMON = '{"@timestamp": "2026-03-02T00:00:0%dZ", "EventID": 1, "Hostname": "h", "Image": "mimikatz.exe"}'
SECURITY = '{"@timestamp": "2026-03-02T00:00:00Z", "EventID": 4688, "Computer": "dc", "NewProcessName": "mimikatz.exe"}'


def publish(folder, name, text, order):
    path = folder / name
    if text is None:
        path.write_bytes(b"no archive")
    else:
        with zipfile.ZipFile(path, "w") as archive:
            archive.writestr("log.json", text)
    os.utime(path, (1_700_000_000 + order,) * 2)


def test_archives_as_table_and_stream(spark, tmp_path):
    folder = tmp_path / "published"
    folder.mkdir()
    register_zip_logs(spark)
    read = lambda: spark.read.format("zip_logs").load(str(folder))
    assert read().count() == 0

    def follow():
        follow_archives(spark, str(folder), str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((os.path.basename(r[0]), *r[1:4]) for r in read_archive_alerts(spark, str(tmp_path / "sink")).collect())

    assert follow() == []
    publish(folder, "b.zip", "\n".join(SYSMON % k for k in range(3)) + "\njunk\n", 1)
    publish(folder, "broken.zip", None, 2)
    (folder / "notes.txt").write_text("not an archive")
    rows = read().collect()
    assert sorted((os.path.basename(r["path"]), r["status"]) for r in rows if r["kind"] == "archive") == [("b.zip", "ok"), ("broken.zip", "not_zip")]
    assert [r["line"] for r in rows if r["kind"] == "line"] == [*(SYSMON % k for k in range(3)), "junk"]
    assert follow() == [("b.zip", "h", 3, 3)]
    # Restarted without news, then with an archive whose name sorts first. It has other fields.
    assert follow() == [("b.zip", "h", 3, 3)]
    publish(folder, "a.zip", SECURITY, 3)
    assert follow() == [("a.zip", "dc", 1, 1), ("b.zip", "h", 3, 3)]
    assert [r["status"] for r in read_unreadable_archives(spark, str(tmp_path / "sink")).collect()] == ["not_zip"]
