def test_only_spaces_and_accents_change(spark):
    from almanac.functions.text import slug

    df = spark.createDataFrame([("São Tomé\tA\nb",), ("Cote d'Ivoire",), (None,)], "name string")
    assert [r[0] for r in df.select(slug("name")).collect()] == ["Sao_Tome\tA\nb", "Cote_d'Ivoire", None]
