import io
import zipfile

from pyspark.sql import functions as F

from shelfwise.functions.filenames import is_accepted_name, product_id_from_name, relative_name
from shelfwise.operators.docx import docx_paragraphs
from shelfwise.plans.warranties import docx_texts, warranty_rows, bad_warranty_files, document_ids

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def make_docx(body_xml: str, with_rels: bool = True) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        if with_rels:
            z.writestr(
                "_rels/.rels",
                '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                '<Relationship Id="r1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                'relationships/officeDocument" Target="word/document.xml"/></Relationships>',
            )
        z.writestr("word/document.xml", f'<w:document xmlns:w="{W}"><w:body>{body_xml}</w:body></w:document>')
    return buf.getvalue()


BODY = (
    '<w:p><w:pPr><w:tabs><w:tab w:val="left" w:pos="720"/></w:tabs></w:pPr><w:r><w:t>A</w:t></w:r></w:p>'
    "<w:p/>"
    "<w:p><w:r><w:t>B</w:t><w:tab/><w:t>C</w:t></w:r><w:r><w:br/><w:t>D</w:t></w:r></w:p>"
    "<w:tbl><w:tr><w:tc><w:p><w:r><w:t>in table</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    '<w:p><w:hyperlink><w:r><w:t xml:space="preserve"> E </w:t></w:r></w:hyperlink></w:p>'
)


def test_paragraphs_skip_tables_and_keep_empty_ones():
    assert docx_paragraphs(make_docx(BODY)) == ["A", "", "B\tC\nD", " E "]
    assert docx_paragraphs(make_docx(BODY, with_rels=False)) == ["A", "", "B\tC\nD", " E "]
    # Deliberately corrupt bytes, made up for the test.
    assert docx_paragraphs(b"not a zip archive") is None
    assert docx_paragraphs(None) is None


def test_damaged_and_encrypted_packages_are_unreadable():
    # Deliberately corrupt packages, made up for the test.
    whole = io.BytesIO()
    with zipfile.ZipFile(whole, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("word/document.xml", f'<w:document xmlns:w="{W}"><w:body>{BODY * 20}</w:body></w:document>')
    damaged = bytearray(whole.getvalue())
    damaged[60:90] = b"\xff" * 30
    assert docx_paragraphs(bytes(damaged)) is None
    encrypted = bytearray(make_docx(BODY))
    for header, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        at = encrypted.find(header)
        while at >= 0:
            encrypted[at + flags] |= 1
            at = encrypted.find(header, at + 4)
    assert docx_paragraphs(bytes(encrypted)) is None


def test_text_boxes_are_not_paragraph_text():
    box = "<w:p><w:r><w:t>a</w:t><w:pict><w:txbxContent><w:p><w:r><w:t>box</w:t></w:r></w:p></w:txbxContent></w:pict></w:r></w:p>"
    assert docx_paragraphs(make_docx(box)) == ["a"]


def test_file_names_and_extraction_on_executors(spark):
    folder = "file:/landing/warranty-docs/"
    good = make_docx(BODY)
    # Made up for the test: a listing of generated files, one with deliberately corrupt bytes.
    rows = [
        (folder + "Warranty_P7.docx", good),
        (folder + "Warranty_a.doc.docx", good),
        (folder + "Warranty_a%20b%25.docx", good),
        (folder + "Warranty_x%2By.docx", good),
        (folder + "warranty_1.docx", good),
        (folder + "Warranty_1.doc", good),
        (folder + "Warranty_.docx", good),
        (folder + "sub/Warranty_1.docx", good),
        (folder + "Warranty_bad.docx", b"PK not really"),
    ]
    files = spark.createDataFrame(rows, "path string, content binary").withColumn("length", F.length("content").cast("long"))
    ids = {r.path.rsplit("/", 1)[-1]: (r.accepted, r.product_id) for r in document_ids(files, folder).collect()}
    assert ids["Warranty_P7.docx"] == (True, "P7")
    assert ids["Warranty_a.doc.docx"] == (True, "a.doc")
    assert ids["Warranty_a%20b%25.docx"] == (True, "a b%")
    assert ids["Warranty_x%2By.docx"] == (True, "x+y")
    for skipped in ["warranty_1.docx", "Warranty_1.doc", "Warranty_.docx", "Warranty_1.docx"]:
        assert ids[skipped] == (False, None)
    texts = {r.product_id: r.warranty_info for r in warranty_rows(files, folder).collect()}
    assert texts == {p: "A\n\nB\tC\nD\n E " for p in ["P7", "a.doc", "a b%", "x+y"]}
    assert [r.product_id for r in bad_warranty_files(files, folder).collect()] == ["bad"]
    docx = {r.path.rsplit("/", 1)[-1]: r.readable for r in docx_texts(files).collect()}
    assert docx["Warranty_bad.docx"] is False and docx["warranty_1.docx"] is True


def test_name_rule_functions_never_null(spark):
    df = spark.createDataFrame([("file:/other/Warranty_1.docx",)], "p string")
    row = df.select(
        relative_name("p", "file:/landing/warranty-docs/").alias("n"),
        is_accepted_name(relative_name("p", "file:/landing/warranty-docs/")).alias("a"),
        product_id_from_name(F.lit("Warranty_1.docx")).alias("i"),
    ).first()
    assert row.n is None and row.a is False and row.i == "1"
