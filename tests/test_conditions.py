"""Condition code sets, recovered codes, ingredient lists and the ICD report against plain Python."""

import xml.etree.ElementTree as ET
from collections import defaultdict

import pytest
from conftest import scale_dir

import brute as B
from codeloom.plans import xml_release
from codeloom.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return scale_dir(data_root, request.param)


def _table(spark, d, name, *columns):
    return [tuple(r) for r in read_table(spark, d, name).select(*columns).collect()]


def _files(spark, d):
    return B.files_by_path(_table(spark, d, "list_lines", "list_path", "line_no", "line"))


def _sorted(found):
    return sorted((tuple(r) for r in found), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingredient_lists(spark, d):
    virtual, actual = defaultdict(set), defaultdict(set)
    for path, content in _table(spark, d, "xml_files", "file_path", "content"):
        root = ET.fromstring(content)
        for row in root.findall("VIRTUAL_PRODUCT_INGREDIENT/*") if "/vmp/" in path else []:
            if row.findtext("VPID") and row.findtext("ISID"):
                virtual[row.findtext("ISID")].add(row.findtext("VPID"))
        for row in root if "/amp/" in path else []:
            if row.findtext("APID") and row.findtext("VPID"):
                actual[row.findtext("VPID")].add(row.findtext("APID"))
    products = defaultdict(set)
    for name, table in (("gold", ("gold_prodcode", "dmdcode", "prodcode", "productname")), ("aurum", ("aurum_prodcode", "dmdid", "ProdCodeId", "ProductName"))):
        for dmd, *rest in _table(spark, d, *table):
            products[dmd].add((name, *rest))
    want = {(isid, *p) for isid, ids in virtual.items() for i in ids for x in {i} | actual[i] for p in products[x]}
    assert want and _sorted(xml_release.ingredient_product_lists(spark, d).collect()) == _sorted(want)
    assert xml_release.malformed_documents(spark, d).count() == 0
