"""A small hand-made trip fixture with the boundary cases of cleaning and analysis.

All rows are made up for the tests. The green file orders its columns differently
from the yellow file, so reading by position would mix them up.
"""

ZONES_CSV = """LocationID,Borough,Zone,service_zone
1,EWR,Airport,EWR
2,Queens,Q-One,Boro Zone
3,Bronx,X-One,Boro Zone
4,Manhattan,M-One,Yellow Zone
5,Manhattan,M-Two,Yellow Zone
6,Brooklyn,K-One,Boro Zone
7,Unknown,N/A,N/A
8,N/A,Outside,N/A
"""

YELLOW_CSV = """trip_id,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,PULocationID,DOLocationID,fare_amount,taxi_type
1,2023-01-01 00:00:00,2023-01-01 00:30:00,1.0,0.5,4,2,60.0,yellow_taxi
2,2023-01-07 23:59:59,2023-01-08 00:14:59,1.0,0.0,4,4,70.0,yellow_taxi
3,2023-01-08 00:00:00,2023-01-08 00:15:00,2.0,0.5,5,4,80.0,yellow_taxi
4,2023-01-03 10:00:00,2023-01-03 10:30:00,1.0,0.5,2,4,50.0,yellow_taxi
5,2023-01-03 11:00:00,2023-01-03 12:00:00,,1.0,2,6,55.0,yellow_taxi
6,2023-01-20 08:00:00,2023-01-20 18:00:00,1.0,20.0,3,1,90.0,yellow_taxi
7,2023-01-21 08:00:00,2023-01-21 10:00:00,3.0,100.0,6,99,300.0,yellow_taxi
8,2023-01-22 09:00:00,2023-01-22 08:45:00,1.0,2.0,4,5,10.0,yellow_taxi
9,2023-03-01 09:00:00,2023-03-01 09:15:00,1.0,2.0,4,4,10.0,yellow_taxi
10,2023-03-12 01:50:00,2023-03-12 03:10:00,0.0,0.0,7,7,25.0,yellow_taxi
11,2023-03-31 23:00:00,2023-03-31 23:01:00,2.0,0.00390625,8,4,40.0,yellow_taxi
12,2023-06-01 07:00:00,2023-06-01 07:20:00,1.0,3.0,4,2,15.0,yellow_taxi
13,2023-06-30 07:00:00,2023-06-30 07:20:00,1.0,3.0,99,2,15.0,yellow_taxi
14,2022-01-15 12:00:00,2022-01-15 12:10:00,1.0,1.0,4,4,0.0,yellow_taxi
15,not-a-time,2023-01-02 10:00:00,1.0,1.0,4,4,9.0,yellow_taxi
16,2023-01-02 10:00:00,,1.0,1.0,4,4,9.0,yellow_taxi
17,2023-01-02 10:00:00,2023-01-02 10:10:00,1.0,-1.0,4,4,9.0,yellow_taxi
18,2023-01-02 10:00:00,2023-01-02 10:10:00,1.0,1.0,4,4,-0.5,yellow_taxi
19,2023-01-02 10:00:00,2023-01-02 10:10:00,1.0,1.0,4,4,,yellow_taxi
"""

GREEN_CSV = """trip_id,lpep_pickup_datetime,lpep_dropoff_datetime,PULocationID,DOLocationID,passenger_count,trip_distance,fare_amount,taxi_type
101,2023-01-02 08:00:00,2023-01-02 08:12:00,6,6,1.0,2.0,12.0,green_taxi
102,2023-03-05 08:00:00,2023-03-05 08:20:00,6,2,1.0,4.0,18.0,green_taxi
103,2023-03-06 08:00:00,2023-03-06 08:09:00,2,4,2.0,1.5,9.0,green_taxi
104,2023-05-10 08:00:00,2023-05-10 08:15:00,4,3,,3.0,14.0,green_taxi
105,2023-02-30 08:00:00,2023-03-01 08:15:00,4,3,1.0,3.0,14.0,green_taxi
"""


def write_fixture(folder: str) -> None:
    """Write the three CSV files into ``folder`` under the feed names."""
    import os

    for name, text in (("trip_zones", ZONES_CSV), ("yellow_trips", YELLOW_CSV),
                       ("green_trips", GREEN_CSV)):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
