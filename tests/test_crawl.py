"""Tests for ingesting a crawler's output directory. All pages, including malformed ones, are synthetic."""

import json
from hashlib import md5
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from formguide.functions import markup
from formguide.schemas import HISTORY_TABLES
from formguide.sources.crawl import Crawl, read_sitemap_files
from formguide.sources.file_trees import FileTree
from tests.compare import assert_same_rows
from tests.samples import club, league_page, match_page, page, sitemap

FETCHES = [
    league_page("EPL/2021", [club(1, "Étoile", 1, 8)], [{"id": 5}]),
    sitemap(1, 2, 9),
    sitemap(1, 1, 2, 3, week=1),
    sitemap(4, path="sitemap.xml?page=2"),
    *[match_page(1, home="Line\r\nbreak")] * 2,
    match_page(2),
    page("match/2", "", week=1),
    match_page(4, home="Ash"),
    match_page(4, home="Yew"),
    match_page(9),
    page("search?q=" + "é" * 400, "\ufeff🌲"),
]


def write_crawl(crawl_dir, fetches):
    """Write page files and a fetch log in the crawler's layout. Only the first sitemap page gets an .xml extension."""
    (crawl_dir / "log").mkdir(parents=True)
    (crawl_dir / "week 1+%").mkdir()
    with open(crawl_dir / "log" / "fetches.jsonl", "w") as log:
        for i, fetch in enumerate(fetches):
            relative_path = (
                f"week 1+%/{i}é.{'xml' if fetch['url'].endswith('.xml') else 'html'}"
            )
            (crawl_dir / relative_path).write_bytes(fetch["html"].encode())
            log_entry = {
                "url": fetch["url"],
                "fetched_at": fetch["fetched_at"].isoformat(),
                "file": relative_path,
            }
            print(json.dumps(log_entry), file=log)
    return str(crawl_dir)


def test_only_latest_sitemap_is_loaded_through_file_source(spark, tmp_path):
    crawl = Crawl(spark, write_crawl(tmp_path, FETCHES))
    with patch.object(
        DataFrameReader, "load", autospec=True, side_effect=DataFrameReader.load
    ) as mock_load:
        assert crawl.sitemap_locations(crawl.newest_pages()).count() == 5
        assert crawl.unlogged_files().isEmpty()
    assert [
        [Path(path).name for path in call.args[1]] for call in mock_load.call_args_list
    ] == [["2é.xml"]]


def test_distributed_listing_and_page_reads_match_file_source(spark, tmp_path):
    distributed_crawl, file_source_crawl = Crawl(
        spark, write_crawl(tmp_path / "a 1%#", FETCHES)
    ), Crawl(spark, str(tmp_path / "a 1%#"))
    for name in (
        "top.gz",
        "a/b/deep",
        ".hidden",
        "_hidden/page",
        "_week=1/page",
        "page._COPYING_",
    ):
        (path := tmp_path / "a 1%#" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name)
    assert FileTree.at(spark, distributed_crawl.folder)
    with patch.object(FileTree, "at", return_value=None):
        files_df = file_source_crawl.files()
        pages_df = file_source_crawl.newest_pages()
    assert_same_rows(distributed_crawl.files(), files_df)
    assert_same_rows(
        distributed_crawl.newest_pages().select(*pages_df.columns), pages_df
    )


def test_read_fails_when_log_entry_has_no_file(spark, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "fetches.jsonl").write_text(
        '{"url": "u", "fetched_at": "2021-10-04T03:00:00"}'
    )
    with pytest.raises(Exception, match="has no file"):
        Crawl(spark, str(tmp_path)).newest_pages()


def test_xml_source_extracts_complete_elements_from_valid_and_malformed_sitemaps(
    spark, tmp_path, monkeypatch
):
    sitemaps = [
        '<?xml version="1.0"?><urlset xmlns="x"><url><loc>\n a </loc><lastmod>1</lastmod></url></urlset>',
        "<urlset><url><loc>a</loc></url><url><loc>a</loc></url><url><loc>b</loc><url><loc>cut",
        "<loc>a?x=1&y=2</loc></stray><loc>after</loc> & <loc id='1'>c</loc ><loc>é&#47;d</loc>",
        "<!-- <loc>old</loc> --><loc><![CDATA[b]]></loc><location>x</location><image:loc>i</image:loc><loc>z</loc>",
        "<url><loc>never closed</url><url><loc>next</loc></url><url><loc>last</loc></url>",
        "<urlset><!-- <loc>old</loc> --><loc id='1'><![CDATA[b]]></loc ><i:loc>i</i:loc><loc>é&#47;d</loc></urlset>",
        "<urlset><url><loc>a</loc></url><url><loc>b</loc></url><ur",
        "<urlset><url><loc>a</loc></url> & <url><loc>b</loc></url></urlset>",
        "Warning: slow query <urlset><loc>a</loc></urlset>",
        "<loc>a</loc><loc>b</loc>",
        "<html><body>Busy</body></html>",
        f"<urlset>{''.join(f'<url><loc>{i}</loc></url>' for i in range(30_000))}</urlset>",
    ]
    for i, text in enumerate(sitemaps):
        (tmp_path / f"{i}.xml").write_text(text)
    texts_df = spark.createDataFrame(
        [(f"{i}.xml", text) for i, text in enumerate(sitemaps)], ["name", "text"]
    )
    actual_df = read_sitemap_files(spark, str(tmp_path)).select(
        F.substring_index("path", "/", -1), "location"
    )
    assert_same_rows(
        actual_df,
        texts_df.select("name", F.explode(markup.sitemap_locations(texts_df.text))),
    )
    monkeypatch.setattr(
        markup, "sitemap_locations", lambda _: F.array().cast("array<string>")
    )
    assert (
        read_sitemap_files(spark, str(tmp_path / f"{len(sitemaps) - 1}.xml")).count()
        == 30_000
    )
