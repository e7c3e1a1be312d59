"""A small hand-made flight file that exercises every cleaning rule.

All values are invented for the tests.  Line numbers in the comments are
1-based positions in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import FLIGHT_LINES_SCHEMA

HEADER = ('"AirlineID","Carrier","FlightNum","FlightDate","Origin","Dest","DepTime",'
          '"DepDelay","ArrTime","ArrDelay","Completion"')

GOLDEN_LINES = [
    HEADER,                                                                   # 1 header
    '1,"AA","10",2008-01-03,"ORD","LAX","0805",5.00,"1030",10.00,0.00',       # 2 kept
    '1,"AA","10",2008-01-04,"ORD","LAX","0830",30.00,"0950",-30.00,0.00',     # 3 band edges
    '1,"AA","11",2008-01-04,"LAX","ORD","1331",31.00,"1900",0.00,0.00',       # 4 outside band
    '2,"UA","20",2008-01-03,"ORD","LAX","0900",-4.00,"1049",-31.00,0.00',     # 5 outside band
    '2,"UA","21",2008-01-03,"ORD","SFO","",null,"",null,null',                # 6 incomplete
    '2,UA,21,2007-12-31,ORD,SFO,2400,45.00,0230,50.00,0.00',                  # 7 no quotes
    HEADER,                                                                   # 8 repeated header
    '1,"AA","12",2008-01-05,"ORD","LAX","0700",,"0925",5.00,0.00',            # 9 blank dep delay
    '3,"DL","30",2008-01-05,"ATL","","0600",2.00,"0800",3.00,0.00',           # 10 blank dest
    '3,"DL","31",2008-01-05,"ATL","ORD","0610",oops,"0810",1.00,0.00',        # 11 bad delay
    '3,"DL","32",2008-01-05',                                                 # 12 short
]

EXPECTED_REASONS = {
    1: "header", 2: None, 3: None, 4: None, 5: None, 6: "incomplete", 7: None, 8: "header",
    9: None, 10: None, 11: "bad_value", 12: "field_count",
}

# Odd lines beyond the golden file, each with the reason it must get.
ODD_LINES = [
    ("﻿" + HEADER, "header"),                                                   # BOM header
    ("", "field_count"),                                                             # empty line
    ("x" * 3000, "field_count"),                                                     # junk
    ('4,"B6","７",2021-02-02,"JFK","BOS","1148",-3.00,"1518",-5.00,0.00', None),      # wide digits
    ("5,NK,9,2021-02-30,MIA,FLL,1148,-3.00,1518,-5.00,0.00", "bad_value"),           # no such day
    ("5,NK,9,2021/02/03,MIA,FLL,1148,-3.00,1518,-5.00,0.00", "bad_value"),           # slashes
    ("5,NK,9,2021-02-03,MIA,FLL,9:05,-3.00,1518,-5.00,0.00", "bad_value"),           # clock text
    ("5,NK,9,2021-02-03,MIA,FLL,1148,NaN,1518,-5.00,0.00", "bad_value"),             # NaN
    ("5,NK,9,2021-02-03,MIA,FLL,1148,1O.00,1518,-5.00,0.00", "bad_value"),           # letter O
    ("5,NK,9,2021-02-03,MIA,FLL,1148, 12.00,1518,-5.00,0.00", "bad_value"),          # space
    ("5,NK,9,2021-02-03,MIA,FLL,1148,-3.00,1518,-5.00,0.00,", None),                 # 12 fields
    ("5,nk ,9,2021-02-03,MIA, ,1148,-3.00,,,1.00", None),                            # diverted
    ('5,"NK","9",2021-02-03,"MIA","FLL","",null,"",null,null', "incomplete"),        # cancelled
]


def lines_frame(spark: SparkSession, lines: list[str], path: str = "ontime/2008/01/a.csv",
                first_id: int = 1) -> DataFrame:
    rows = [(first_id + i, path, i + 1, value) for i, value in enumerate(lines)]
    return spark.createDataFrame(rows, FLIGHT_LINES_SCHEMA)


def golden(spark: SparkSession) -> DataFrame:
    return lines_frame(spark, GOLDEN_LINES)
