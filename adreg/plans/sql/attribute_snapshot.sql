-- All house attribute versions valid on 2024-10-30.
SELECT * FROM houses_params WHERE startdate <= DATE '2024-10-30' AND DATE '2024-10-30' <= enddate
